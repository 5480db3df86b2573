"""Approximate nearest neighbours by inner product, on graphs built by NN-descent.

Distinct vectors are placed in cells by nearness to centres that are fitted on a sample.  In each
cell, vectors start with random neighbours.  A round joins every vector's neighbours, and those
that have it as a neighbour, with their short codes, scores them against each other, and keeps
the best for each.  Queries go to the cells with the nearest centres and walk their graphs
greedily.  How many cells they need is measured: on clustered vectors a few, on vectors without
structure most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import saved, table
from .top_search import usable

#: Vectors of one graph; a cell with more is dealt into several graphs, which are all searched.
GRAPH_ROWS = 8192
#: Most vectors that the centres are fitted on (those with the smallest hashes), and how many each centre needs.
SAMPLE, SAMPLE_PER_CELL = 20_000, 16
#: Queries whose exact neighbours tell how many cells to search, and the share of neighbours these cells must hold.
TRIALS, COVERED = 200, 0.98
NEAR, CIRCLE, ROUNDS = 20, 16, 5
ENTRIES, POOL, EXPANDED = 768, 224, 16
QUERIES_PER_BLOCK = 4096


def fit_centres(x: np.ndarray, n: int, turns: int = 8) -> np.ndarray:
    """``n`` centres of the rows of ``x`` by k-means."""
    centres = x[:n].copy()
    for _ in range(turns):
        own = nearest_centre(x, centres)
        sums, size = np.zeros_like(centres), np.bincount(own, minlength=n)[:, None]
        np.add.at(sums, own, x)
        centres = np.where(size > 0, sums / np.maximum(size, 1), centres)
    return centres


def nearest_centre(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(x @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)


def matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def codes(vectors: pd.Series) -> list[bytes]:
    """A scale and a signed byte for each component."""
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    scale = np.maximum(np.abs(x).max(axis=1), 1e-300) / 127
    small = np.rint(x / scale[:, None]).astype(np.int8)
    return [np.float64(s).tobytes() + c.tobytes() for s, c in zip(scale, small)]


def distinct_vectors(vectors: DataFrame, width: int, most_copies: int) -> DataFrame:
    """Each distinct vector once (same, vector, copies), with its ``most_copies`` smallest ids.

    More copies of one vector can't be among a query's best, as ties go to smaller ids.
    """
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    same = Window.partitionBy("same").orderBy("vec_id", "row")
    return saved(vectors.withColumn("vector", padded).withColumn("same", F.xxhash64("vector"))
                 .withColumn("rank", F.row_number().over(same)).where(F.col("rank") <= most_copies)
                 .groupBy("same").agg(F.first("vector").alias("vector"), F.collect_list(F.struct("vec_id", "row")).alias("copies")),
                 "graph-vectors")


def index_nodes(distinct: DataFrame, width: int) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """Nodes numbered within their graph (shard), the shards of each cell, and the cells' centres."""
    cells = max(1, min(-(-distinct.count() // GRAPH_ROWS), SAMPLE // SAMPLE_PER_CELL))
    sample = [r[0] for r in distinct.orderBy("same").limit(SAMPLE if cells > 1 else 1).select("vector").collect()]
    centres = fit_centres(matrix(sample, width), cells) if sample else np.zeros((1, width))
    cell = F.pandas_udf(lambda v: pd.Series(nearest_centre(np.stack(v.to_numpy()), centres)), "long")
    placed = saved(distinct.withColumn("cell", cell("vector")), "graph-cells")
    parts, first = [], 0
    for r in placed.groupBy("cell").count().orderBy("cell").collect():  # at most SAMPLE / SAMPLE_PER_CELL rows
        parts.append((r["cell"], first, -(-r["count"] // GRAPH_ROWS)))
        first += parts[-1][2]
    parts = F.broadcast(distinct.sparkSession.createDataFrame(parts, "cell long, first long, parts long"))
    shard = Window.partitionBy("shard")
    coded = F.pandas_udf(lambda v: pd.Series(codes(v)), "binary")
    nodes = saved(placed.join(parts, "cell").withColumn("shard", F.col("first") + F.pmod("same", "parts"))
                  .withColumn("place", F.row_number().over(shard.orderBy("same")) - 1).withColumn("n", F.count(F.lit(1)).over(shard))
                  .withColumn("node", F.shiftleft("shard", 20) + F.col("place"))
                  .select("node", "cell", "shard", "place", "n", "vector", "copies", coded("vector").alias("code")), "graph-nodes")
    return nodes, parts, centres


def cells_to_search(nodes: DataFrame, queries: DataFrame, centres: np.ndarray, k: int) -> int:
    """How many of the nearest cells hold COVERED of the k exact neighbours of TRIALS queries."""
    if len(centres) == 1:
        return 1
    trials = matrix([r[0] for r in queries.orderBy(F.xxhash64("row")).limit(TRIALS).select("vector").collect()], centres.shape[1])

    def best(batches):
        scores, cells = np.zeros((len(trials), 0)), np.zeros((len(trials), 0), np.int64)
        for b in batches:
            if len(b):
                scores = np.hstack([scores, trials @ np.stack(b["vector"].to_numpy()).T])
                cells = np.hstack([cells, np.tile(b["cell"].to_numpy(), (len(trials), 1))])
                top = np.argsort(-scores, axis=1)[:, :k]
                scores, cells = np.take_along_axis(scores, top, 1), np.take_along_axis(cells, top, 1)
        yield pd.DataFrame({"trial": np.repeat(np.arange(len(trials)), scores.shape[1]), "score": scores.ravel(), "cell": cells.ravel()})

    order = Window.partitionBy("trial").orderBy(F.desc("score"))
    found = (nodes.select("vector", "cell").mapInPandas(best, "trial long, score double, cell long")
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("trial", "cell").toPandas())
    if found.empty:
        return 1
    turn = np.argsort(np.argsort(-(trials @ centres.T), axis=1), axis=1)[found["trial"], found["cell"]]
    return int(np.quantile(turn, COVERED, method="higher")) + 1


def score_circles(batches):
    """For every member of each node's circle, the three other members nearest to it."""
    for b in batches:
        if not b.num_rows:
            continue
        members = b["members"].flatten().to_numpy()
        raw = np.frombuffer(b"".join(b["codes"].flatten().to_pylist()), np.uint8).reshape(len(members), -1)
        x = raw[:, 8:].view(np.int8) * raw[:, :8].copy().view(np.float64)
        sizes = np.diff(b["members"].offsets.to_numpy())
        starts = np.cumsum(sizes) - sizes
        out = []
        for size in np.unique(sizes[sizes > 1]):
            at = starts[sizes == size][:, None] + np.arange(size)
            scores = np.einsum("aik,ajk->aij", x[at], x[at], optimize=True)
            scores[:, np.arange(size), np.arange(size)] = -np.inf
            best = np.argsort(-scores, axis=2)[:, :, :min(3, size - 1)]
            out.append((np.repeat(members[at], best.shape[2]), np.take_along_axis(members[at][:, None, :], best, 2).ravel(),
                        np.take_along_axis(scores, best, 2).ravel()))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["node", "near", "score"])


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """(node, near, score): about the NEAR best neighbours of each node within its shard."""
    other = lambda i: F.shiftleft("shard", 20) + F.pmod(F.xxhash64("node", i), F.col("n"))
    graph = (nodes.select("node", F.explode(F.transform(F.sequence(F.lit(1), F.lit(NEAR)), other)).alias("near"),
                          F.lit(float("-inf")).alias("score")).where("node != near"))
    coded = nodes.select(F.col("node").alias("member"), "code")
    ranked = Window.partitionBy("node").orderBy(F.desc("score"), "near")
    for turn in range(ROUNDS):
        pick = Window.partitionBy("node").orderBy(F.xxhash64("node", "member", F.lit(turn)))
        circles = (graph.select("node", F.col("near").alias("member"))
                   .union(graph.select("near", F.col("node").alias("member")))
                   .withColumn("rank", F.row_number().over(pick)).where(F.col("rank") <= CIRCLE)
                   .join(coded, "member").groupBy("node").agg(F.collect_list(F.struct("member", "code")).alias("circle")))
        found = (circles.select(F.col("circle.member").alias("members"), F.col("circle.code").alias("codes"))
                 .mapInArrow(score_circles, "node long, near long, score double").where("node != near"))
        graph = saved(graph.union(found).groupBy("node", "near").agg(F.max("score").alias("score"))
                      .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= NEAR).drop("rank"), "graph-edges")
    return graph


def walk(queries: np.ndarray, vectors: np.ndarray, links: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Greedy search of one graph for all ``queries``: places and scores of the k best met, -1 and -inf if fewer.

    ``links`` holds each vector's neighbours, filled up with the number of vectors.  A query keeps a pool of
    the best it has met and follows their links until it has followed all.  The last value returned counts
    the inner products.
    """
    n, m = len(vectors), len(queries)
    links = np.vstack([links, np.full(links.shape[1], n)])
    entries = np.linspace(0, n - 1, min(n, ENTRIES)).astype(np.int64)
    size, scored = max(k, POOL), m * len(entries)
    seen = np.zeros((m, n + 1), bool)
    seen[:, entries], seen[:, n] = True, True
    pool, scores, opened = np.full((m, size), n), np.full((m, size), -np.inf), np.zeros((m, size), bool)

    def keep(at: np.ndarray, met: np.ndarray, met_scores: np.ndarray) -> None:
        every = np.hstack([scores[at], met_scores])
        best = np.argsort(-every, axis=1, kind="stable")[:, :size]
        scores[at] = np.take_along_axis(every, best, 1)
        pool[at] = np.take_along_axis(np.hstack([pool[at], met]), best, 1)
        opened[at] = np.take_along_axis(np.hstack([opened[at], np.zeros(met.shape, bool)]), best, 1)

    active = np.arange(m)
    keep(active, np.tile(entries, (m, 1)), queries @ vectors[entries].T)
    while True:
        fresh = ~opened[active] & (pool[active] < n)
        active, fresh = active[fresh.any(axis=1)], fresh[fresh.any(axis=1)]
        if not len(active):
            break
        follow = fresh & (np.cumsum(fresh, axis=1) <= EXPANDED)  # pools are sorted, best first
        opened[active] |= follow
        first = np.argsort(~follow, axis=1, kind="stable")[:, :EXPANDED]
        nodes = np.where(np.take_along_axis(follow, first, 1), np.take_along_axis(pool[active], first, 1), n)
        met = np.sort(links[nodes].reshape(len(active), -1), axis=1)
        new = ~seen[active[:, None], met]
        new[:, 1:] &= met[:, 1:] != met[:, :-1]
        at, _ = np.nonzero(new)
        met_scores = np.full(met.shape, -np.inf)
        met_scores[new] = np.einsum("ij,ij->i", vectors[met[new]], queries[active[at]])
        seen[active[at], met[new]] = True
        scored += len(at)
        keep(active, np.where(new, met, n), met_scores)
    return np.where(scores > -np.inf, pool, -1)[:, :k], scores[:, :k], scored


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """About the k nearest other rows of each query row of ``vectors`` (vec_id long, vector array<double>).

    Returns query_id, rank, vec_id and score (inner product in double precision), ties to the smaller id.
    Rows are indexed whatever their number; equal vectors and repeated ids are each found.
    An empty input gives no rows.
    """
    rows = saved(vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "vector",
                                F.coalesce(is_query, F.lit(False)).alias("is_query")), "graph-rows")
    width, queries = rows.agg(F.max(F.size("vector"))).first()[0] or 0, rows.where("is_query")
    nodes, parts, centres = index_nodes(distinct_vectors(rows, width, k + 1), width)
    edges = neighbour_graph(nodes)
    place = lambda c: F.col(c).bitwiseAND((1 << 20) - 1)
    both = edges.select("node", "near").union(edges.select("near", "node"))
    few = Window.partitionBy("node").orderBy(F.xxhash64("node", "near"))
    linked = (both.distinct().withColumn("rank", F.row_number().over(few)).where(F.col("rank") <= 2 * NEAR)
              .groupBy("node").agg(F.collect_list(place("near")).alias("links")))
    graph = nodes.join(linked, "node", "left").select("node", "shard", "vector", "links")

    searched = cells_to_search(nodes, queries, centres, k)
    near_cells = F.pandas_udf(lambda v: pd.Series(list(np.argsort(-(matrix(v, width) @ centres.T), axis=1)[:, :searched])), "array<long>")
    asked = saved(queries.withColumn("cell", F.explode(near_cells("vector"))).join(parts, "cell")
                  .withColumn("shard", F.explode(F.expr("sequence(first, first + parts - 1)")))
                  .withColumn("block", F.floor((F.row_number().over(Window.partitionBy("shard").orderBy("row")) - 1) / QUERIES_PER_BLOCK))
                  .select("row", "vec_id", "vector", "shard", "block"), "graph-asked")
    # A graph is copied once for every QUERIES_PER_BLOCK queries that come to it.
    blocks = asked.groupBy("shard").agg(F.max("block").alias("last"))
    copied = graph.join(blocks, "shard").withColumn("block", F.explode(F.expr("sequence(0L, last)"))).drop("last")

    def search(q: pd.DataFrame, g: pd.DataFrame) -> pd.DataFrame:
        if q.empty or g.empty:
            return pd.DataFrame({"row": [], "query_id": [], "node": [], "score": []})
        g = g.sort_values("node")
        x, links = np.stack(g["vector"].to_numpy()), np.full((len(g), 2 * NEAR), len(g))
        for i, near in enumerate(g["links"]):
            if near is not None:
                links[i, :len(near)] = near
        out = []
        for i in range(0, len(q), 256):
            part = q.iloc[i:i + 256]
            top, scores, _ = walk(matrix(part["vector"], width), x, links, k + 1)
            of = np.nonzero(top >= 0)[0]
            out.append(pd.DataFrame({"row": part["row"].to_numpy()[of], "query_id": part["vec_id"].to_numpy()[of],
                                     "node": g["node"].to_numpy()[top[top >= 0]], "score": scores[top >= 0]}))
        return pd.concat(out)

    found = saved(asked.groupBy("shard", "block").cogroup(copied.groupBy("shard", "block"))
                  .applyInPandas(search, "row long, query_id long, node long, score double"), "graph-found")
    best = Window.partitionBy("row").orderBy(F.desc("score"), "node")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1).drop("rank")
    copies = nodes.select("node", F.explode("copies").alias("copy"))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "copy.vec_id", "copy.row")
    return (found.join(copies, "node").where("copy.row != row").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", F.col("copy.vec_id").alias("vec_id"), "score"))


def graph_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest found for every twentieth vector of ``embeddings``."""
    vectors = table(spark, root, "embeddings")
    vectors = (vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0))
               .select("vec_id", F.col("embedding").cast("array<double>").alias("vector")))
    return nearest(vectors, F.col("vec_id") % 20 == 0, 20)
