"""Benchmark passages in documents against a word-by-word comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from bronzeline.llm import decontamination
from bronzeline.llm.decontamination import WINDOW, FMIndex, Phrases, benchmark_passages, search_shard, word_hashes


def plain_search(words: list[str], items: list[tuple[str, str]]) -> tuple[list[bool], set[str]]:
    """Which words lie in a phrase, and whose phrases they are."""
    hit, of = [False] * len(words), set()
    for item, text in items:
        said = text.split()
        for i in range(max(1, len(said) - WINDOW + 1) if said else 0):
            phrase = said[i:i + WINDOW]
            for j in range(len(words) - len(phrase) + 1):
                if words[j:j + len(phrase)] == phrase:
                    hit[j:j + len(phrase)] = [True] * len(phrase)
                    of.add(item)
    return hit, of


@pytest.mark.parametrize("seed", range(40))
def test_finds_every_phrase(seed):
    rng = random.Random(seed)
    vocabulary = rng.choice([2, 3, 8, 40])
    said = lambda n: " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))
    items = [(str(i), said(rng.choice([0, 1, 3, 9, 10, 11, 25]))) for i in range(5)]
    docs = [f"{said(rng.choice([0, 1, 40]))} other {rng.choice(items)[1]} {said(5)}" for _ in range(6)]
    docs += docs[:2]
    spans, found = search_shard([word_hashes(d) for d in docs], Phrases.of(items))
    for doc, spans_of, items_of in zip(docs, spans, found):
        hit, of = plain_search(doc.split(), items)
        covered = [any(s["start"] <= i < s["end"] for s in spans_of) for i in range(len(hit))]
        assert (covered, items_of) == (hit, of)
        assert all(a["end"] < b["start"] for a, b in zip(spans_of, spans_of[1:]))


def test_index_finds_repeats_at_all_places():
    symbols = np.array([1, 2, 1, 2, 1, 2, 0, 1, 2, 0])
    row, position = FMIndex(symbols).find(np.array([[0, 1, 2], [1, 2, 1], [2, 2, 2], [0, 0, 9]]))
    assert sorted(zip(row.tolist(), position.tolist())) == [(0, 0), (0, 2), (0, 4), (0, 7), (1, 0), (1, 2)]


@pytest.mark.parametrize("pass_chars", [decontamination.PASS_CHARS, 20])
def test_every_row_stays_with_merged_spans(spark, monkeypatch, pass_chars):
    monkeypatch.setattr(decontamination, "PASS_CHARS", pass_chars)
    long = "a b c d e f g h i j k l"
    items = spark.createDataFrame([("7", long), ("7", long), ("8", "Short one"), (None, "zz"), ("9", None), ("10", "...")], "item_id string, text string")
    rows = [(1, f"x {long.upper()} y short-ONE", "p"), (1, "zz", "q"), (2, None, "r"), (None, "", None), (3, "a b c d e f g h i", "s"), (4, "word " * 500_000 + "short one", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string")
    got = benchmark_passages(docs, items)
    assert got.columns == ["doc_id", "text", "n_words", "spans", "items"]
    assert sorted(((r["doc_id"], r["n_words"], [tuple(s) for s in r["spans"]], r["items"]) for r in got.collect()), key=str) == sorted([
        (1, 16, [(1, 13), (14, 16)], ["7", "8"]), (1, 1, [(0, 1)], [""]), (2, 0, [], []), (None, 0, [], []), (3, 9, [], []),
        (4, 500_002, [(500_000, 500_002)], ["8"])], key=str)
    assert benchmark_passages(docs.limit(0), items).count() == 0
    assert benchmark_passages(docs, items.limit(0)).where("size(spans) > 0").count() == 0
