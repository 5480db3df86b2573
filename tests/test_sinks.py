"""Writes: appends, per-date commit counts, partition replaces, snapshots."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bronzeline.plans.bronze import dry_run, load_services, read_services_bronze
from bronzeline.session import new_dir
from bronzeline.sinks import snapshots

DDL = "name string, ingest_date string"


def _batch(spark, date, names):
    return spark.createDataFrame([(n, date) for n in names], DDL)


def test_snapshots_publish_and_rewrite(spark):
    table = new_dir(spark, "snap")
    assert snapshots.read_latest(spark, table) is None
    v0 = snapshots.write_snapshot(_batch(spark, "d", ["a"]), table)
    v1 = snapshots.write_snapshot(_batch(spark, "d", ["a", "b"]), table)
    assert (v0, v1) == (0, 1)
    assert snapshots.read_latest(spark, table).count() == 2
    snapshots.write_snapshot(_batch(spark, "d", ["x", "y", "z"]), table, version=1)
    assert snapshots.read_latest(spark, table).count() == 3
    assert snapshots.read_latest(spark, table, before=1).count() == 1


def test_dry_run_writes_nothing(spark, small):
    before = set(os.listdir(os.path.dirname(new_dir(spark, "probe"))))
    preview, report = dry_run(spark, small)
    assert preview.count() == 10
    sections = {r["section"] for r in report.collect()}
    assert sections == {"count", "schema", "distinct"}
    after = set(os.listdir(os.path.dirname(new_dir(spark, "probe"))))
    assert after == before


def test_load_quarantines_invalid_dates_and_counts_per_date(spark, small):
    res = load_services(spark, small)
    bronze = read_services_bronze(spark, res.target)
    per_date = {r[0]: r[1] for r in bronze.groupBy("ingest_date").count().collect()}
    assert all(per_date.get(d, 0) == n for d, n in res.rows_written.items())
    assert "2024-13-01" not in per_date
    assert res.quarantine is not None
    quarantined = spark.read.parquet(res.quarantine)
    assert quarantined.where(F.col("folder_value") != "2024-13-01").count() == 0
    assert quarantined.count() > 0
