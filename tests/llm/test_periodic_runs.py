"""Periodic passages against every period tried word by word."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from bronzeline.llm import periodic_runs
from bronzeline.llm.periodic_runs import collapse_runs, runs_of


def hashed(words: list) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(str(w)) for w in words), np.uint64, len(words))


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period): the smallest period of each stretch that can't be extended."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i - start + period >= max(periodic_runs.LEAST_LENGTH, 2 * period):
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_words(rng: random.Random) -> list[int]:
    """Words with one period, or stretches of a short period inside a longer one."""
    part = [rng.randrange(rng.choice([1, 2, 5, 100])) for _ in range(rng.randrange(1, 150))]
    short = [part[i % min(len(part), 4)] for i in range(rng.randrange(100))]
    return rng.choice([part, part * rng.randrange(2, 5) + part[:7], (short + [7] + short + [8]) * rng.randrange(1, 4), short + part + short + part])


@pytest.mark.parametrize("seed", range(40))
def test_finds_every_run(seed):
    texts = [periodic_words(random.Random(100 * seed + i)) for i in range(5)] + [[]]
    assert [[tuple(r) for r in runs.tolist()] for runs in runs_of([hashed(t) for t in texts])] == [plain_runs(t) for t in texts]


def test_keeps_one_period_and_all_rows(spark):
    line = "one two three four five six seven "
    rows = [(1, "a b " + line * 3 + "end", "x"), (1, "a b " + line * 3 + "end", "x"), (2, None, None), (3, "", "y"), (None, "no  repeats\n", "z"), (4, "go " * 500_000, "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = collapse_runs(docs)
    assert got.columns == ["doc_id", "n_words", "runs", "text"]
    once = (1, 24, [(2, 21, 7)], "a b " + line + "end")
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(
        [once, once, (2, 0, [], None), (3, 0, [], ""), (None, 2, [], "no  repeats\n"), (4, 500_000, [(0, 500_000, 1)], "go")], key=str)
    assert collapse_runs(docs.limit(0)).count() == 0
