"""Drift between months of made-up deliveries."""

from __future__ import annotations

import pytest

from bronzeline.plans import drift


def _drift(spark, rows):
    df = spark.createDataFrame(rows, "ingest_date string, plan string, charge double")
    counts = drift.value_counts(df, "t", [("plan", "string"), ("charge", "double"), ("ingest_date", "string")])
    return {(r["month"], r["column_name"]): (r["previous_month"], r["rows"], r["previous_rows"], r["drift"])
            for r in drift.monthly_drift(counts).collect()}


ROWS = [("2024-01-01", "a", 1.0), ("2024-01-31", "b", 2.0), ("2024-03-01", "a", None), ("2024-03-01", "a", 2.0),
        ("2024-03-02", None, 1.0), ("2024-03-09", "b", 2.0), ("2024-04-01", "c", 9.0)]


def test_months_are_compared_with_the_one_delivered_before(spark):
    got = _drift(spark, ROWS)
    assert got == {("2024-03", "plan"): ("2024-01", 4, 2, 0.25), ("2024-03", "charge"): ("2024-01", 4, 2, 0.25),
                   ("2024-04", "plan"): ("2024-03", 1, 4, 1.0), ("2024-04", "charge"): ("2024-03", 1, 4, 1.0)}


def test_repeated_deliveries_change_no_drift(spark):
    once, twice = _drift(spark, ROWS), _drift(spark, ROWS * 2)
    assert {k: v[3] for k, v in twice.items()} == pytest.approx({k: v[3] for k, v in once.items()})
    same = _drift(spark, [(f"2024-0{m}-01", p, c) for m in (1, 2) for p, c in (("a", 0.1), ("b", None), (None, 3.0)) for _ in range(m)])
    assert {v[3] for v in same.values()} == {0.0}
