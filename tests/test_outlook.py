"""Neighbourhoods, anonymous releases, forecasts and training rows on a few made-up customers."""

from __future__ import annotations

from collections import Counter

import pytest

from bronzeline.plans import hotspots, outlook, release
from bronzeline.session import new_dir
from bronzeline.specs import DEMOGRAPHICS, LOCATIONS, SERVICES, SERVICES_HEADER, STATUS


def _neighbours(spark, places, radius_km=10.0):
    df = spark.createDataFrame(places, "customer_id string, latitude double, longitude double, churned boolean")
    return {r[0]: tuple(r)[1:] for r in hotspots.neighbourhood_churn(df, radius_km).collect()}


def test_neighbours_across_the_date_line_and_at_the_pole(spark):
    got = _neighbours(spark, [("a", 0.0, 179.99, True), ("b", 0.0, -179.99, False), ("c", 0.0, 179.0, True),
                              ("d", 89.99, 0.0, True), ("e", 89.99, 180.0, False), ("f", 90.0, 55.0, False)])
    assert got == {"a": (1, 0, 0.0), "b": (1, 1, 1.0), "c": (0, 0, None), "d": (2, 0, 0.0), "e": (2, 1, 0.5), "f": (2, 1, 0.5)}


def test_customers_at_one_address_are_neighbours_at_any_radius(spark):
    got = _neighbours(spark, [(str(i), 40.0, -100.0, i == 0) for i in range(50)], radius_km=0.0)
    assert got["0"] == (49, 0, 0.0) and got["1"] == (49, 1, 1 / 49)
    assert _neighbours(spark, []) == {}


def test_a_release_shortens_zip_codes_only_as_far_as_needed(spark):
    people = ([("90001", 30, "f")] * 3 + [("90002", 30, "f")] + [("90003", 30, "f")] * 2 + [("10001", 30, "f")]
              + [(None, 30, "f")] * 2 + [("90001", None, None)] * 2)
    df = spark.createDataFrame(people, "zip_code string, age_from long, gender string")
    got = Counter((r["zip_code"], r["age_from"], r["zip_length"]) for r in release.coarsened(df, 3).collect())
    assert got == {("90001", 30, 5): 3, ("90002", 30, 4): 1, ("90003", 30, 4): 2, ("10001", 30, 0): 1, (None, 30, 0): 2,
                   ("90001", None, None): 2}


def test_releases_hold_no_small_group_and_count_who_is_withheld(spark, small):
    done = release.release_customers(spark, small, new_dir(spark, "release"), k=25)
    groups = done.rows.groupBy("zip_length", "zip", "age_from", "gender").count()
    assert groups.agg({"count": "min"}).first()[0] >= 25 and "customer_id" not in done.rows.columns
    everyone = release.release_customers(spark, small, new_dir(spark, "release"), k=1)
    assert everyone.withheld == 0 and done.rows.count() + done.withheld == everyone.rows.count()


@pytest.fixture(scope="module")
def landing(spark) -> str:
    """Made-up deliveries of one customer whose Q2 outcome comes on 2024-05-01."""
    root = new_dir(spark, "outlook-landing")
    lines = []
    for date, contract in (("2024-01-10", "One Year"), ("2024-04-30", "Two Year"), ("2024-05-01", "Month-to-Month")):
        path = f"raw/telco/services/ingest_date={date}/a.csv"
        row = {"customer_id": "a", "quarter": "Q1", "contract": contract, "tenure_in_months": "4", "monthly_charge": "10"}
        lines += [(path, 1, SERVICES_HEADER), (path, 2, ";".join(row.get(c, "") for c in SERVICES.bronze_names))]
    spark.createDataFrame(lines, "file_path string, line_no int, line string").write.parquet(f"{root}/services_raw_lines.parquet")
    tables = {
        STATUS: [("2024-02-01", {"quarter": "Q1", "churn_value": "0", "satisfaction_score": "2"}),
                 ("2024-03-01", {"quarter": "q1 ", "churn_value": "0", "satisfaction_score": "5"}),
                 ("2024-05-01", {"quarter": "Q2", "churn_value": "1", "satisfaction_score": "1"}),
                 ("2024-06-01", {"quarter": "Q1", "churn_value": "0", "satisfaction_score": "1"})],
        DEMOGRAPHICS: [("2024-03-01", {"age": "41"}), ("2024-04-01", {"age": None}), ("2024-05-01", {"age": "42"})],
        LOCATIONS: [("2024-05-02", {"zip_code": "90001"})],
    }
    for table, rows in tables.items():
        columns = [*table.bronze_names, "ingest_date"]
        spark.createDataFrame([tuple({"customer_id": "a", "ingest_date": d, **r}.get(c) for c in columns) for d, r in rows],
                              ", ".join(f"{c} string" for c in columns)).write.parquet(f"{root}/{table.landing}.parquet")
    return root


def test_training_rows_know_nothing_delivered_with_or_after_the_outcome(spark, landing):
    assert {tuple(r) for r in outlook.churn_training_set(spark, landing).collect()} == {
        ("a", "Q1", "2024-02-01", False, "One Year", 4, 10.0, None, None, None),
        ("a", "Q2", "2024-05-01", True, "Two Year", 4, 10.0, None, None, 3.5)}


def test_forecasts_lie_within_the_months_asked_for(spark, small):
    rows = outlook.customer_value_forecast(spark, small, months=6).collect()
    assert rows and all(0 <= r["expected_months"] <= 6 + 1e-9 for r in rows)
    longest = max(r["tenure"] for r in rows)
    assert all(r["expected_months"] <= 6 for r in rows if r["tenure"] == longest)
