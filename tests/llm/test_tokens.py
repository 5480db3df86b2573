"""The word encoder gives the tokenizer's own ids."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from bronzeline.llm.packing import tokenizer_path
from bronzeline.llm.tokens import WordEncoder


def test_rare_characters_and_odd_spacing():
    path = tokenizer_path()
    encoder, tokenizer = WordEncoder(path), Tokenizer.from_file(path)
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    for code in [*range(0x3000), 0x1C89, *range(0xA7C0, 0xA7E0), *range(0x10D40, 0x10D90), *range(0x1F600, 0x1F610)]:
        text = f"a{chr(code)}b {chr(code)}'s Σ{chr(code)}"
        assert encoder.encode(text).tolist() == ids(text), hex(code)
    rng = random.Random(1)
    for _ in range(3000):  # deliberately garbled text, made up for the test
        text = "".join(rng.choices("abSTrevmdl'''..,-!09 \t\n\r\x0b\x1c\x00\x7f<|>é", k=rng.randrange(1, 24)))
        assert encoder.encode(text).tolist() == ids(text), repr(text)
