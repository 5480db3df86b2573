"""Search on neighbour graphs: what it finds and how much it has to look at."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bronzeline.llm import graph_search


def exact(x: np.ndarray, queries: np.ndarray, k: int) -> list[set[int]]:
    scores = x[queries] @ x.T
    scores[np.arange(len(queries)), queries] = -np.inf
    return [set(r) for r in np.argsort(-scores, axis=1)[:, :k].tolist()]


@pytest.mark.parametrize("spread, most_cells", [(0.3, 7), (5.0, 8)])
def test_cells_searched_follow_the_structure(spark, monkeypatch, spread, most_cells):
    monkeypatch.setattr(graph_search, "GRAPH_ROWS", 512)
    counted = []
    measure = graph_search.cells_to_search
    monkeypatch.setattr(graph_search, "cells_to_search", lambda *a: counted.append(measure(*a)) or counted[-1])
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 16))[rng.integers(0, 60, 4000)] + spread * rng.normal(size=(4000, 16))
    x /= np.linalg.norm(x, axis=1)[:, None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, vector array<double>")
    found = graph_search.nearest(rows, F.col("vec_id") % 40 == 0, 10).toPandas()
    queries = np.arange(0, 4000, 40)
    near = found.groupby("query_id")["vec_id"].agg(set)
    assert np.mean([len(near[q] & best) for q, best in zip(queries, exact(x, queries, 10))]) >= 9
    assert counted[0] <= most_cells


def test_clustered_vectors_are_found_by_scoring_few():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1000, 64))[rng.integers(0, 1000, 100_000)] + 0.5 * rng.normal(size=(100_000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    queries = np.arange(0, len(x), 500)
    best = exact(x, queries, 20)
    centres = graph_search.fit_centres(x[:graph_search.SAMPLE], 13)
    own, order = graph_search.nearest_centre(x, centres), np.argsort(-(x[queries] @ centres.T), axis=1)
    found, scored = [[] for _ in queries], 0
    for cell in range(13):
        at, asked = np.flatnonzero(own == cell), np.flatnonzero((order[:, :5] == cell).any(axis=1))
        links = np.argpartition(-(x[at] @ x[at].T), 21, axis=1)[:, :21]
        top, scores, n = graph_search.walk(x[queries[asked]], x[at], links, 21)
        scored += n
        for i, places, values in zip(asked, top, scores):
            found[i] += [(v, at[p]) for v, p in zip(values, places) if p >= 0 and at[p] != queries[i]]
    hits = [len({p for _, p in sorted(f, reverse=True)[:20]} & b) for f, b in zip(found, best)]
    assert np.mean(hits) >= 18 and scored / len(queries) < 0.1 * len(x)
