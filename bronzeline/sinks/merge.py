"""Upserts into keyed tables stored in key buckets.

A keyed table's rows lie in buckets, ``_bucket = pmod(xxhash64(keys), n)``.  An
upsert reads only the buckets its incoming rows fall in, picks the winner of every
key among stored and incoming rows, and writes those buckets to a folder of their own.
A small manifest (bucket, folder, number of buckets, schema) then names the folder that
holds each bucket now.  Its snapshot appears all at once, so readers see the table
before or after an upsert, and a run that stops midway changes nothing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bronzeline.operators.latest import latest_by_key
from bronzeline.sinks.snapshots import complete_versions, partition_folders, read_latest, write_snapshot

BUCKET = "_bucket"
DEFAULT_BUCKETS = 64
MANIFEST = "bucket int, folder string, buckets int, schema string"


def bucket_of(keys: list[str], buckets: int = DEFAULT_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _manifest(spark: SparkSession, table: str) -> list:
    """One row for each stored bucket, and one without a bucket that keeps the schema of an empty table."""
    stored = read_latest(spark, f"{table}/_manifest")
    return [] if stored is None else stored.collect()


def _read_buckets(spark: SparkSession, table: str, manifest: list, wanted: set[int] | None = None) -> DataFrame:
    schema = StructType.fromJson(json.loads(manifest[0]["schema"]))
    paths = [f"{table}/{r['folder']}/{BUCKET}={r['bucket']}" for r in manifest
             if r["bucket"] is not None and (wanted is None or r["bucket"] in wanted)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def upsert_by_key(spark: SparkSession, table: str, incoming: DataFrame, keys: list[str], order: list[str],
                  columns: list[str], buckets: int = DEFAULT_BUCKETS, reduced: bool = False, summed: str | None = None,
                  batch: int | None = None) -> None:
    """Merge ``incoming`` into ``table``: per key the row greatest in ``order`` wins, stored or new.

    ``reduced`` says ``incoming`` already holds one row per key and needs no aggregation of its own.
    The column ``summed`` adds up over stored and new rows, whichever wins; ``incoming`` must be reduced then.
    ``batch`` is the growing number of a stream's batch: one that the table already holds changes nothing.
    The number of buckets belongs to the table: another one than it was made with is an error.
    """
    if batch is not None and batch <= max(complete_versions(spark, f"{table}/_manifest"), default=-1):
        return
    manifest = _manifest(spark, table)
    if manifest and manifest[0]["buckets"] != buckets:
        raise ValueError(f"{table} has {manifest[0]['buckets']} buckets, not {buckets}")
    rows = incoming.select(*columns)
    schema = manifest[0]["schema"] if manifest else rows.schema.json()
    folder, by = f"data-{uuid.uuid4().hex[:12]}", [(k, F.col(k)) for k in keys]
    if not reduced:
        rows = latest_by_key(rows, keys=by, order=order, columns=columns)
    if any(r["bucket"] is not None for r in manifest):
        # Written once: the incoming rows give the touched buckets and join the merge.
        rows = rows.checkpoint()
        touched = {r[0] for r in rows.select(bucket_of(keys, buckets)).distinct().collect()}
        both = _read_buckets(spark, table, manifest, touched).unionByName(rows).withColumn(BUCKET, bucket_of(keys, buckets))
        # A key has two rows at most, so one shuffle by bucket serves both the merge and the write.
        rows = latest_by_key(both.repartition(BUCKET), keys=[(BUCKET, F.col(BUCKET)), *by], order=order, columns=[*columns, BUCKET], summed=summed)
    else:
        # Rows are gathered by bucket, and a large bucket is written by several tasks.
        rows = rows.withColumn(BUCKET, bucket_of(keys, buckets)).hint("rebalance", BUCKET)
    rows.write.partitionBy(BUCKET).parquet(f"{table}/{folder}")
    written = map(int, partition_folders(spark, f"{table}/{folder}"))
    now = {r["bucket"]: r["folder"] for r in manifest} | dict.fromkeys(written, folder) | {None: None}
    write_snapshot(spark.createDataFrame([(b, f, buckets, schema) for b, f in now.items()], MANIFEST).coalesce(1),
                   f"{table}/_manifest", version=batch)


def read_keyed(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """The stored rows, one for each key; none before the first row arrives."""
    return _read_buckets(spark, table, _manifest(spark, table)).select(*columns)
