"""Intermediate tables written once to the cluster's shared folder and read back."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return the written table.

    This cuts the lineage like ``checkpoint()``, computes ``df`` only once, and
    gives Spark the table's true size, so that joins broadcast it only when small.
    """
    path = new_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the data folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


#: Most rows of a slim table (ids and hashes) that every executor may hold a copy of.
BROADCAST_ROWS = 1_000_000


def small_side(slim: DataFrame) -> DataFrame:
    """Mark a written table of a few long columns for broadcast if it has at most BROADCAST_ROWS rows.

    A larger one is returned as it is, and Spark shuffles both sides of the join.
    """
    return F.broadcast(slim) if slim.count() <= BROADCAST_ROWS else slim


#: Bytes that a task turns into Python values at once where more make no better result.
BLOCK_BYTES = 4_000_000


def text_blocks(batches: Iterable[pa.RecordBatch], most: int = BLOCK_BYTES, columns: tuple[str, ...] = ("text",)) -> Iterator[pa.RecordBatch]:
    """The rows in blocks whose ``columns`` take at most ``most`` bytes together, or of a single row."""
    for batch in batches:
        ends = np.cumsum(sum(pc.fill_null(pc.binary_length(batch[c]), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns))
        begin = 0
        while begin < len(ends):
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end
