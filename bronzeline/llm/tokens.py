"""Fast, exact encoding with a word-level byte-pair tokenizer file.

Such a tokenizer lower-cases, drops white space and merges within words only, so the
ids of a text are those of its words in a row.  Each process remembers the words it has
met.  New ones of ASCII characters go straight to the tokenizer's merges, others through
the whole tokenizer, as do texts that hold one of its added tokens, such as an end mark.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")
REMEMBERED = 400_000


class WordEncoder:
    """Encodes texts to little-endian ids of ``dtype`` with the tokenizer file at ``path``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        added = [regex.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = regex.compile("|".join(added) or r"(?!)", regex.IGNORECASE)
        self.chunks: dict[bytes, bytes] = {}

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)

    def _piece(self, piece: str) -> bytes:
        key = piece.encode()  # a piece is also the only one of its own chunk
        ids = self.chunks.get(key)
        return ids if ids is not None else self._remember(key, np.array([t.id for t in self.tokenizer.model.tokenize(piece)], self.dtype))

    def _chunk(self, key: bytes) -> bytes:
        chunk = key.decode()
        if not (key.isascii() and chunk.isprintable()):
            return self._remember(key, self._whole(chunk))
        if key.isalpha():
            return self._piece(chunk)
        return self._remember(key, b"".join(map(self._piece, PIECE.findall(chunk))))

    def _remember(self, key: bytes, ids: np.ndarray | bytes) -> bytes:
        if len(self.chunks) >= REMEMBERED:
            self.chunks.clear()
        self.chunks[key] = ids = bytes(ids)
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text, without special tokens; NULL counts as empty."""
        if not text:
            return np.zeros(0, self.dtype)
        if self.added.search(text):
            return self._whole(text)
        known = self.chunks.get
        return np.frombuffer(b"".join([known(c) or self._chunk(c)  # lower() changes only A to Z in bytes
                                       for c in text.encode().lower().replace(b"\n", b" ").split(b" ") if c]), self.dtype)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file."""
    return WordEncoder(path)
