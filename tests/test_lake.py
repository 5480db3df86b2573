"""Tables with a common log: changes appear at once, can be undone by stopping, and old versions stay readable."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from bronzeline.plans import lake as jobs
from bronzeline.plans.current import status_current_by_quarter
from bronzeline.session import new_dir
from bronzeline.sinks import lake as lake_tables
from bronzeline.sinks.lake import Lake, VersionEnded, VersionTaken
from bronzeline.specs import ALL_TABLES, SERVICES

DDL = "customer_id string, value int, ingest_date string"


@pytest.fixture
def lake(spark, monkeypatch):
    monkeypatch.setitem(jobs.BRONZE_DDL, "status", DDL)
    monkeypatch.setitem(jobs.BRONZE_DDL, "locations", DDL)
    return Lake(spark, new_dir(spark, "lake"))


def batch(spark, *rows):
    return spark.createDataFrame(list(rows), DDL)


def rows_of(lake, table="status", version=None):
    return sorted((tuple(r) for r in lake.read(table, DDL, version).collect()), key=str)


def test_written_rows_show_only_once_published(spark, lake):
    one, two = ("a", 1, "2024-01-01"), ("b", 2, "2024-01-02")
    parts = lake.write("status", batch(spark, one, two)) + lake.write("locations", batch(spark, one))
    assert rows_of(lake) == [] and lake.version() == 0
    assert lake.publish("load", parts) == 1
    assert (rows_of(lake), rows_of(lake, "locations")) == ([one, two], [one])
    old = [p for p in parts if p.ingest_date == "2024-01-01"]
    assert lake.publish("replace", lake.write("status", batch(spark, ("c", None, "2024-01-01"))), old) == 2
    assert (rows_of(lake), rows_of(lake, "locations")) == ([two, ("c", None, "2024-01-01")], [])
    assert rows_of(lake, version=1) == [one, two]


@pytest.mark.parametrize("room", [10_000, 0])
def test_written_rows_are_counted_without_reading_them(spark, lake, monkeypatch, room):
    monkeypatch.setattr(lake_tables, "COUNTED_DATES", room)
    read, parquet = [], DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *paths, **o: read.extend(paths) or parquet(self, *paths, **o))
    dates = {"2024-01-01": 2, "2024-13-01": 1, "9:30 50%": 3, None: 2, "caf\u00e9": 1} | {f"2024-02-{d}": 1 for d in range(10, 25)}
    parts = lake.write("status", batch(spark, *[(None, i, d) for d, n in dates.items() for i in range(n)]).repartition(2), gathered=True)
    assert {p.ingest_date: p.rows for p in parts} == dates
    assert bool(read) == (room == 0)
    files = [f for f in Path(lake.root).rglob("*.parquet") if f.is_file()]
    assert (sum(p.files for p in parts), sum(p.bytes for p in parts)) == (len(files), sum(f.stat().st_size for f in files))
    assert lake.write("status", batch(spark)) == []


def test_second_writer_from_the_same_version_fails(spark, lake):
    lake.publish("load", lake.write("status", batch(spark, ("a", 1, "2024-01-01"))), after=0)
    with pytest.raises(VersionTaken):
        lake.publish("load", lake.write("status", batch(spark, ("b", 1, "2024-01-01"))), after=0)
    assert rows_of(lake) == [("a", 1, "2024-01-01")]
    assert not [f for f in os.listdir(f"{lake.root}/log") if f.startswith(".") and not f.endswith(".crc")]


def test_load_that_stops_midway_changes_no_table(spark, small, monkeypatch):
    lake = Lake(spark, new_dir(spark, "lake"))
    write = Lake.write

    def stops(self, table, rows, gathered=False):
        if table == "locations":
            raise OSError("disk gone")
        return write(self, table, rows, gathered)

    monkeypatch.setattr(Lake, "write", stops)
    with pytest.raises(OSError):
        jobs.load_lake(lake, small)
    assert [jobs.read_lake(lake, t.name).count() for t in ALL_TABLES] == [0] * 5
    monkeypatch.undo()
    assert jobs.load_lake(lake, small) == 1
    assert all(jobs.read_lake(lake, t.name).count() == jobs.bronze_rows(spark, small, t).count() > 0 for t in ALL_TABLES)


def test_compaction_keeps_rows_and_leaves_tidy_dates_alone(spark, lake):
    days = ["2024-01-01", "2024-01-02", "2024-01-03"]
    for i in range(3):
        lake.publish("append", lake.write("status", batch(spark, *[(f"c{i}", i, d) for d in days[:2]], ("same", None, days[0]))))
    tidy = lake.write("status", batch(spark, ("z", 9, days[2])))
    before = rows_of(lake, version=lake.publish("append", tidy))
    first = jobs.compact(lake)
    assert rows_of(lake) == before
    assert {(p.ingest_date, p.files) for p in lake.parts()} == {(d, 1) for d in days} and tidy[0] in lake.parts()
    assert jobs.compact(lake) == first + 1 and lake.parts() == lake.parts(first)


def test_compaction_splits_large_dates(spark, lake):
    rows = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("customer_id"), F.col("id").cast("int").alias("value"),
                                       F.lit("2024-01-01").alias("ingest_date"))
    lake.publish("load", lake.write("status", rows.repartition(50), gathered=True))
    size = sum(p.bytes for p in lake.parts())
    jobs.compact(lake, max_file_mb=size / 4 / 2**20)
    now = lake.parts()
    assert 2 <= sum(p.files for p in now) <= jobs.files_needed(sum(p.bytes for p in now), size // 4)
    assert lake.read("status", DDL).agg(F.count_distinct("value"), F.count("*")).first()[:] == (200_000, 200_000)


def test_erasure_removes_every_trace_and_survives_a_stop(spark, small, monkeypatch):
    lake = Lake(spark, new_dir(spark, "lake"))
    jobs.load_lake(lake, small)
    # One customer of the quarantine leaves too.
    quarantined = jobs.read_lake(lake, jobs.QUARANTINE).where("line_no > 1").select(jobs.customer_of(jobs.QUARANTINE).alias("customer_id")).limit(1)
    gone = jobs.departed_customers(status_current_by_quarter(spark, small), "Q1").unionByName(quarantined)
    ids = {r[0] for r in gone.collect()}
    left = lambda: sum(jobs.read_lake(lake, t).where(jobs.customer_of(t).isin(ids)).count() for t in (*jobs.CUSTOMER_TABLES, jobs.QUARANTINE))
    with monkeypatch.context() as stopped:
        stopped.setattr(Lake, "publish", lambda *_, **__: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            jobs.erase_customers(lake, gone)
    found = left()
    assert found > 0
    report = jobs.erasure_report(lake, jobs.erase_customers(lake, gone)).collect()
    assert left() == 0 and 0 < sum(r["removed"] for r in report) < found
    assert all(r["rows_before"] == r["removed"] + r["rows_after"] for r in report)
    assert sum(r["removed"] for r in jobs.erasure_report(lake, jobs.erase_customers(lake, gone)).collect()) == 0


def test_one_services_date_is_searched_in_the_paths(spark):
    root = new_dir(spark, "landing")
    line = ";" * (len(SERVICES.columns) - 1)
    lines = [(f"raw/ingest_date={d}/a.csv", 2, f"{c}{line}") for d, c in (("2024-01-01", "a"), ("2024-01-02", "b"), ("2024-01-011", "c"))]
    spark.createDataFrame(lines, "file_path string, line_no int, line string").write.parquet(f"{root}/services_raw_lines.parquet")
    rows = jobs.bronze_rows(spark, root, SERVICES, "2024-01-01")
    assert [(r["customer_id"], r["ingest_date"]) for r in rows.collect()] == [("a", "2024-01-01")]
    assert "Contains(file_path" in rows._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("limit, shuffles", [(1, False), (0, True)])
def test_few_erased_customers_shuffle_no_rows(spark, lake, monkeypatch, limit, shuffles):
    for table in jobs.CUSTOMER_TABLES + (jobs.QUARANTINE,):
        monkeypatch.setitem(jobs.BRONZE_DDL, table, DDL)
    monkeypatch.setattr(jobs, "customer_of", lambda table: F.trim("customer_id"))
    kept = [("b", 1, "2024-01-01"), (None, 2, "2024-01-01"), ("b", 3, "2024-01-02")]
    lake.publish("load", lake.write("status", batch(spark, (" a", 4, "2024-01-01"), *kept)))
    written, write = [], Lake.write

    def spy(self, table, rows, gathered=False):
        written.append((gathered, "Exchange hashpartitioning" in rows._jdf.queryExecution().executedPlan().toString()))
        return write(self, table, rows, gathered)

    monkeypatch.setattr(Lake, "write", spy)
    jobs.erase_customers(lake, batch(spark, ("a", 0, "")), broadcast_ids=limit)
    assert rows_of(lake) == sorted(kept, key=str)
    assert [gathered for gathered, _ in written] == [not shuffles]
    assert shuffles or not written[0][1]


def test_days_are_published_one_by_one_also_after_a_stop(spark, small, monkeypatch):
    lake, publish, calls = Lake(spark, new_dir(spark, "lake")), Lake.publish, []

    def stops(self, *args, **kwargs):
        calls.append(1)
        if len(calls) > 5:
            raise OSError("stopped")
        return publish(self, *args, **kwargs)

    with monkeypatch.context() as stopped:
        stopped.setattr(Lake, "publish", stops)
        with pytest.raises(OSError):
            jobs.publish_days(lake, small)
    assert lake.version() == 5
    third = jobs.read_lake(lake, "status", version=3).count()
    jobs.publish_days(lake, small)
    report = jobs.day_report(lake).collect()
    dates = [d for _, d in sorted({(r["version"], r["ingest_date"]) for r in report})]
    assert dates == sorted(set(dates)) and len(dates) == lake.version()
    total = {t.name: jobs.bronze_rows(spark, small, t).count() for t in ALL_TABLES}
    assert {r["table_name"]: r["rows_total"] for r in report if r["version"] == len(dates)} == total
    assert jobs.read_lake(lake, "status", version=3).count() == third == sum(r["rows_added"] for r in report if r["version"] <= 3 and r["table_name"] == "status")


def test_ended_versions_lose_only_their_own_files(spark, lake):
    data = lambda: {os.path.relpath(d, lake.root) for d, _, files in os.walk(lake.root) if any(f.endswith(".parquet") for f in files)}
    for i in range(4):
        lake.publish("replace", lake.write("status", batch(spark, ("a", i, "2024-01-01"))), lake.parts())
    assert len(data()) == 4
    assert lake.end_versions(2).count() == 0 and len(data()) == 2
    assert [rows_of(lake, version=v) for v in (3, 4)] == [[("a", 2, "2024-01-01")], [("a", 3, "2024-01-01")]]
    with pytest.raises(VersionEnded):
        lake.read("status", DDL, 2)
    assert [tuple(r) for r in jobs.version_report(lake, "status").orderBy("version").collect()] == [
        (v, "replace", 1, v > 2) for v in (1, 2, 3, 4)]
    # Another run's files are named, not deleted.
    assert Lake(spark, lake.root).end_versions(1).count() == 3 and len(data()) == 2
