"""Rankings and scans whose work must stay whole and in proportion."""

from __future__ import annotations

import random
import time
from collections import Counter

import numpy as np
import pytest

from bronzeline.llm import packing, quality
from bronzeline.llm.secrets import find_secrets


@pytest.mark.parametrize("common", [0, 1 / 16, 1])
def test_neighbours_are_ranked_by_all_terms(monkeypatch, common):
    monkeypatch.setattr(packing, "COMMON", common)
    rng = np.random.default_rng(3)
    docs = [np.minimum(rng.zipf(1.3, rng.integers(1, 400)), 900).astype("<u2") for _ in range(150)]
    counts = [Counter(d.tolist()) for d in docs]
    held, mean = Counter(t for c in counts for t in c), np.mean([len(d) for d in docs])
    weight = {t: np.log1p((len(docs) - n + 0.5) / (n + 0.5)) for t, n in held.items()}
    index = packing.WordIndex(docs)
    for seed in range(0, 150, 10):
        scores = np.array([sum(weight[t] * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * len(d) / mean)) for t in counts[seed] if t in c)
                           for c, d in zip(counts, docs)])
        near = index.neighbours(seed)
        assert sorted(near) == np.flatnonzero(scores).tolist()
        assert np.all(np.diff(scores[near]) <= 1e-4 * scores.max())


def test_many_secrets_in_one_text_take_linear_time():
    # Made-up credentials.
    rng = random.Random(1)
    text = " ".join(f"{rng.getrandbits(128):032x}" for _ in range(50_000))
    began = time.monotonic()
    assert len(find_secrets(text)) == 50_000
    assert time.monotonic() - began < 20


def test_quality_cut_covers_all_labels(spark):
    good = [(i, " ".join(f"word{i}x{j}" for j in range(30 + i % 9)), 1) for i in range(80)]
    bad = [(i, "BUY NOW $$$ ### " * 9 + str(i), 0) for i in range(80, 120)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, quality long")
    for sample in (40, 20_000):
        scores = quality.score_documents(docs, quality.fit_quality(docs, docs.select("doc_id", "quality"), sample))
        kept = {r["doc_id"] for r in scores.where("predicted = 1").collect()}
        assert len(kept) >= 70 and not kept & {i for i, *_ in bad}
