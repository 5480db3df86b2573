"""The daily services job, the silver layer and files that arrive late, on small deliveries with known results."""

from __future__ import annotations

import os

import pytest

from bronzeline.plans.bronze import daily_services_job, read_services_bronze
from bronzeline.plans.silver import CURRENT, build_silver, read_silver
from bronzeline.session import new_dir
from bronzeline.sinks.lake import Lake
from bronzeline.specs import ALL_TABLES, SERVICES_HEADER
from bronzeline.streaming import services as svc


def line(customer: str, charge: str = "1,5") -> str:
    return f"{customer};1;Q1" + ";" * 21 + f";{charge};;;;"


@pytest.fixture
def export(tmp_path):
    (tmp_path / "a.csv").write_text("\n".join([SERVICES_HEADER, line("1"), "", line("2"), "broken;line"]))
    (tmp_path / "b.csv").write_text(SERVICES_HEADER + "\n" + line("1") + "\n")
    return str(tmp_path)


def test_daily_job_commits_and_doubles(spark, export):
    target = f"{new_dir(spark, 'bronze')}/services"
    for times in (1, 2):
        report = daily_services_job(spark, export, "2025-12-31", commit=True, target=target).first()
        assert (report["rows_delivered"], report["rows_written"], report["target"], report["ingest_date"]) == (4, 4, target, "2025-12-31")
        rows = read_services_bronze(spark, target).collect()
        assert sorted(r["customer_id"] for r in rows) == sorted(["1", "1", "2", "broken"] * times)
        assert {r["monthly_charge"] for r in rows} == {1.5, None} and sum(r["_corrupt"] == "broken;line" for r in rows) == times


def test_daily_job_without_commit_only_reports(spark, export, capfd):
    target = f"{new_dir(spark, 'bronze')}/services"
    report = {(r["section"], r["name"], r["value"]) for r in daily_services_job(spark, export, "2025-12-31", target=target).collect()}
    assert {("count", "rows", "4"), ("count", "delivered", "4"), ("schema", "monthly_charge", "double")} <= report
    assert "customer_id" in capfd.readouterr().out and not os.path.exists(target)


def test_daily_job_rejects_an_impossible_date_first(spark, export):
    target = f"{new_dir(spark, 'bronze')}/services"
    with pytest.raises(ValueError):
        daily_services_job(spark, export, "2025-02-30", commit=True, target=target)
    assert not os.path.exists(target)


def test_silver_holds_the_current_tables_and_a_second_run_changes_nothing(spark, small):
    lake = Lake(spark, new_dir(spark, "silver"))
    first = build_silver(lake, small)
    for table in ALL_TABLES:
        want = CURRENT[table.name](spark, small)
        got = read_silver(lake, table).select(*want.columns)
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    reasons = {r["reason"] for r in lake.read("services_rejected", "reason string, ingest_date string").collect()}
    assert reasons and reasons <= {"malformed line", "no customer id"}
    again = build_silver(lake, small)
    assert sorted(map(tuple, lake.rows_by_date(first).collect())) == sorted(map(tuple, lake.rows_by_date(again).collect()))


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1]])
def test_order_of_arrival_does_not_matter(spark, order):
    root = new_dir(spark, "late")
    paths = svc.paths_under(f"{root}/landing", root)
    files = [("2024-04-01", [line("1", "1,0"), line("1", "1,0"), line(" ")]), ("2024-05-01", [line("1 ", "2,0"), "x;y"]),
             ("2024-04-02", [line("1", "3,0"), line("2", "4,0")])]
    for i in order:
        date, lines = files[i]
        rows = [(f"raw/ingest_date={date}/f.csv", n + 1, text) for n, text in enumerate([SERVICES_HEADER, *lines])]
        spark.createDataFrame(rows, svc.LINES_SCHEMA).coalesce(1).write.mode("append").parquet(paths.landing)
        svc.run_to_end(svc.keep_current(spark, paths))
    got = {(r["customer_id"], r["monthly_charge"], r["ingest_date"], r["records"]) for r in svc.read_current(spark, paths).collect()}
    assert got == {("1", 2.0, "2024-05-01", 4), ("2", 4.0, "2024-04-02", 1)}
