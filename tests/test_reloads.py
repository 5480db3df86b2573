"""Reloads, quarantines and upserts on small hand-made landings: nothing stale stays, nothing is lost."""

from __future__ import annotations

import datetime as dt

import pytest

from bronzeline.plans.bronze import load_services, read_services_bronze
from bronzeline.session import new_dir
from bronzeline.sinks import merge
from bronzeline.sinks.merge import read_keyed, upsert_by_key
from bronzeline.specs import SERVICES_HEADER


def _landing(spark, files: dict[str, list[str]], header: str = SERVICES_HEADER) -> str:
    """A landing with one made-up services file per date; each id is one data line."""
    root = new_dir(spark, "landing")
    rows = []
    for date, ids in files.items():
        path = f"raw/telco/services/ingest_date={date}/a.csv"
        rows += [(path, i + 1, line) for i, line in enumerate([header, *[f"{c};1;Q1" + ";" * 26 for c in ids]])]
    spark.createDataFrame(rows, "file_path string, line_no int, line string").write.parquet(
        f"{root}/services_raw_lines.parquet")
    return root


def _ids(spark, target):
    return sorted((r["ingest_date"], r["customer_id"]) for r in read_services_bronze(spark, target).collect())


def test_impossible_requested_date_is_rejected(spark):
    root, target = _landing(spark, {"2024-01-01": ["a"]}), new_dir(spark, "services")
    with pytest.raises(ValueError):
        load_services(spark, root, target, dates=["2024-01-01", "2024-13-01"])
    assert not merge._manifest(spark, target)


def test_invalid_lines_are_quarantined_once(spark):
    root, target = _landing(spark, {"2024-01-01": ["a"], "2024-13-01": ["x"]}), new_dir(spark, "services")
    quarantine = load_services(spark, root, target).quarantine
    load_services(spark, root, target, dates=["2024-01-01"], mode="overwrite")
    load_services(spark, root, target)
    assert spark.read.parquet(quarantine).count() == 2


def test_only_headers_of_loaded_dates_are_checked(spark):
    good, bad = {"2024-01-01": ["a"]}, {"2024-01-02": ["b"]}
    root = _landing(spark, good)
    spark.read.parquet(f"{_landing(spark, bad, 'Other;Header')}/services_raw_lines.parquet").write.mode("append").parquet(
        f"{root}/services_raw_lines.parquet")
    assert load_services(spark, root, dates=["2024-01-01"], strict_header=True).rows_written == {"2024-01-01": 1}
    with pytest.raises(ValueError):
        load_services(spark, root, dates=["2024-01-02"], strict_header=True)


def test_landing_without_loadable_files_gives_no_rows(spark):
    assert _ids(spark, load_services(spark, _landing(spark, {"2024-13-01": ["x"]})).target) == []


DDL = "k string, at int, v string"


def _upsert(spark, table, rows, **more):
    upsert_by_key(spark, table, spark.createDataFrame(rows, DDL), ["k"], ["at"], ["k", "at", "v"], **more)


def _stored(spark, table):
    return sorted(tuple(r) for r in read_keyed(spark, table, ["k", "at", "v"]).collect())


def test_upsert_keeps_the_greatest_row_of_each_key(spark):
    table = new_dir(spark, "keyed")
    _upsert(spark, table, [("a", 1, "old"), ("b", 5, "new"), ("a", 2, "mid")])
    _upsert(spark, table, [("a", 3, "new"), ("b", 4, "late"), ("c", 1, "first")])
    assert _stored(spark, table) == [("a", 3, "new"), ("b", 5, "new"), ("c", 1, "first")]


def test_stopped_upsert_changes_nothing_and_can_be_repeated(spark, monkeypatch):
    table = new_dir(spark, "keyed")
    _upsert(spark, table, [("a", 1, "x"), ("b", 1, "x")])

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(merge, "write_snapshot", stop)
        with pytest.raises(RuntimeError):
            _upsert(spark, table, [("a", 2, "y")])
    assert _stored(spark, table) == [("a", 1, "x"), ("b", 1, "x")]
    _upsert(spark, table, [("a", 2, "y")])
    assert _stored(spark, table) == [("a", 2, "y"), ("b", 1, "x")]


def test_another_bucket_count_is_refused_and_empty_input_is_an_empty_table(spark):
    table = new_dir(spark, "keyed")
    _upsert(spark, table, [])
    assert _stored(spark, table) == []
    with pytest.raises(ValueError):
        _upsert(spark, table, [("a", 1, "x")], buckets=7)
    _upsert(spark, table, [("a", 1, "x")])
    assert _stored(spark, table) == [("a", 1, "x")]
