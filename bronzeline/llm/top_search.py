"""Exact top-k search by integer inner product.

Queries and candidates are dealt into blocks of bounded size.  Each pair of blocks
is one group: the candidates' components are its inverted lists, one per term,
and each term scatters its weighted postings into a dense array of scores.  A
partition selection keeps the best of the block, and the blocks' bests are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import saved, table

QUERIES_PER_BLOCK = 512
ROWS_PER_BLOCK = 4096
RESULT = "query_row long, query_id long, vec_id long, score long"


def usable(vector: Column) -> Column:
    """True for vectors without NULL, NaN or infinite components."""
    return F.coalesce(vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def dense(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors lack the last terms."""
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_numpy()).astype(np.int64)
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def block_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Scores (rows x queries), added up term by term from the postings."""
    scores = np.zeros((len(rows), len(queries)), np.int64)
    for term in range(rows.shape[1]):
        weights, postings = queries[:, term], np.flatnonzero(rows[:, term])
        if len(postings) and weights.any():
            scores[postings] += rows[postings, term][:, None] * weights
    return scores


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, highest first, ties to the smaller id."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def top_matches(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k best other rows for each query row of ``vectors`` (vec_id long, weights array<long>).

    A row is never its own match; another row with the same id is.  Returns query_id,
    rank, vec_id and score, ties in favour of the smaller id; an empty input gives
    no rows.  Scores must fit a long.
    """
    rows = saved(vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "weights",
                                F.coalesce(is_query, F.lit(False)).alias("is_query")), "search-rows")
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    row_blocks, query_blocks = -(-n // ROWS_PER_BLOCK) or 1, -(-n_queries // QUERIES_PER_BLOCK) or 1
    deal = lambda blocks: F.pmod(F.xxhash64("row"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))
    queries = (rows.where("is_query").withColumn("query_block", deal(query_blocks))
               .withColumn("row_block", every(row_blocks)))
    others = rows.withColumn("row_block", deal(row_blocks)).withColumn("query_block", every(query_blocks))

    def search(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame({x.split()[0]: [] for x in RESULT.split(", ")}, dtype="int64")
        width = max(map(len, [*q["weights"], *c["weights"]]))
        scores = block_scores(dense(q["weights"], width), dense(c["weights"], width))
        ids, own = c["vec_id"].to_numpy(), c["row"].to_numpy()
        found = []
        for j, (row, vec_id) in enumerate(zip(q["row"], q["vec_id"])):
            at = best(scores[:, j], ids, k + 1)
            at = at[own[at] != row][:k]
            found.append(pd.DataFrame({"query_row": row, "query_id": vec_id, "vec_id": ids[at], "score": scores[at, j]}))
        return pd.concat(found)

    block = ("query_block", "row_block")
    found = saved(queries.groupBy(*block).cogroup(others.groupBy(*block)).applyInPandas(search, RESULT), "search-found")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def exact_top_matches(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector of ``embeddings``, components as 256ths."""
    vectors = table(spark, root, "embeddings")
    vectors = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("weights"))
    return top_matches(vectors, F.col("vec_id") % 50 == 0, 5)
