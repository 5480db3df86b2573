"""Versioned snapshots for tables that are replaced as a whole (current tables).

A table folder holds ``v<number>/`` sub-folders, each a complete Parquet
snapshot.  A writer publishes the next number; Spark's ``_SUCCESS`` marker
shows a snapshot is complete, and readers take the newest complete one.  A
snapshot can be rewritten under a chosen number, which makes replaying the
same micro-batch idempotent.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def partition_folders(spark: SparkSession, path: str) -> dict:
    """The folders that a partitioned write has left in ``path``, by their column's value; None stands for NULL."""
    fs, root, _ = _fs(spark, path)
    named = [(st.getPath().getName().partition("="), st.getPath()) for st in fs.listStatus(root)]
    return {None if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value): folder for (_, equals, value), folder in named if equals}


def complete_versions(spark: SparkSession, table_path: str) -> list[int]:
    fs, root, jvm = _fs(spark, table_path)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[1:]))
    return sorted(out)


def snapshot_path(table_path: str, version: int) -> str:
    return f"{table_path.rstrip('/')}/v{version:010d}"


def write_snapshot(df: DataFrame, table_path: str, version: int | None = None) -> int:
    """Write ``df`` as a new complete snapshot (or rewrite snapshot ``version``) and return its number."""
    spark = df.sparkSession
    if version is None:
        done = complete_versions(spark, table_path)
        version = (done[-1] + 1) if done else 0
    df.write.mode("overwrite").parquet(snapshot_path(table_path, version))
    return version


def read_snapshot(spark: SparkSession, table_path: str, version: int) -> DataFrame:
    return spark.read.parquet(snapshot_path(table_path, version))


def read_latest(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame | None:
    """The newest complete snapshot (older than ``before`` when given), or None when there is none."""
    done = complete_versions(spark, table_path)
    if before is not None:
        done = [v for v in done if v < before]
    return read_snapshot(spark, table_path, done[-1]) if done else None
