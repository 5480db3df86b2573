"""Whole-table cleaning operators keep row counts and follow the table specs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bronzeline.operators import cleaning
from bronzeline.operators.bronze import services_bronze_from_lines, table_bronze
from bronzeline.operators.latest import latest_by_key
from bronzeline.specs import BOM, CORRUPT, POPULATION, SERVICES, SERVICES_HEADER, STATUS


def test_rename_keeps_order_and_ignores_absent(spark):
    df = spark.createDataFrame([(1, "a", "b")], "k int, c_name string, seg string")
    out = cleaning.rename_columns(df, {"c_name": "customer_id", "seg": "segment", "missing": "x"})
    assert out.columns == ["k", "customer_id", "segment"]


def test_rename_rejects_chained_map(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(ValueError):
        cleaning.rename_columns(df, {"a": "b", "b": "c"})


def test_stamp_rejects_impossible_date(spark):
    df = spark.createDataFrame([(1,)], "k int")
    with pytest.raises(ValueError):
        cleaning.stamp_ingest_date(df, "2024-13-01")
    assert cleaning.stamp_ingest_date(df, "2024-01-01").first()["ingest_date"] == "2024-01-01"


def test_stepwise_and_spec_cleaning_agree(spark):
    rows = [("C1", " 1", "Q1", "3", "Very low", "Stayed", " y ", "0", "12", "Low", "6112,26", "6000-6499", None,
             None, "2024-01-01"),
            ("C2", None, "q2", "x", None, "churned", "maybe", "1", "1 0", None, "1.234,5", None, "Price",
             "Too costly; moved on", "2024-01-02")]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in STATUS.bronze_names + ["ingest_date"]))
    a = table_bronze(raw, STATUS).collect()
    b = cleaning.clean_stepwise(raw, STATUS).collect()
    assert a == b
    assert a[0]["count"] == 1 and a[0]["churn_label"] is True and a[0]["cltv"] == 6112.26
    assert a[1]["satisfaction_score"] is None and a[1]["churn_label"] is False and a[1]["cltv"] is None
    assert a[1]["churn_score"] == 10


def test_population_counts_with_spaces(spark):
    raw = spark.createDataFrame([("1", "01026", "54 492", "2024-01-02"), ("2", "01050", "21", "2024-01-02"),
                                 ("3", "01069", "7 290", "2024-01-02"), ("4", "01079", "2 438.0", "2024-01-02")],
                                "id string, zip_code string, population string, ingest_date string")
    got = [(r.zip_code, r.population) for r in table_bronze(raw, POPULATION).collect()]
    assert got == [("01026", 54492), ("01050", 21), ("01069", None), ("01079", None)]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


# A made-up services line with 29 fields, written the way the landing files write them.
GOOD_LINE = ("8920-UYROS;1;Q1;No;0;29;Bundle 4;y;39,87;TRUE;Yes;Cable;29,9;Yes;Yes;No;No; no;No;YES;no;"
             "Month-to-Month;no;Direct Debit;71,59;2076,56;0,00;0,00;2528,38")
GOOD_FIELDS = GOOD_LINE.split(";")


def test_services_lines_to_bronze(spark):
    good = GOOD_LINE
    quoted = good.replace("Bundle 4", '"Bundle 2; loyalty"')
    short = ";".join(good.split(";")[:28])
    path = "raw/telco/services/ingest_date=2024-04-01/f.csv"
    lines = _lines(spark, [(path, 1, BOM + SERVICES_HEADER), (path, 2, good), (path, 3, quoted),
                           (path, 4, short), ("raw/telco/services/ingest_date=2024-13-01/g.csv", 2, good)])
    rows = services_bronze_from_lines(lines).collect()
    assert len(rows) == 3
    assert rows[0]["phone_service"] is True and rows[0]["monthly_charge"] == 71.59 and rows[0][CORRUPT] is None
    assert rows[1]["offer"] == "Bundle 2; loyalty" and rows[1][CORRUPT] is None
    assert rows[2][CORRUPT] == short and rows[2]["total_long_distance_charges"] is None
    assert [c for c in services_bronze_from_lines(lines).columns] == SERVICES.bronze_names + ["ingest_date", CORRUPT]


def test_cleaning_keeps_row_count(spark, medium):
    from bronzeline.sources.landing import read_raw
    raw = read_raw(spark, medium, STATUS)
    assert table_bronze(raw, STATUS).count() == raw.count()
    assert table_bronze(raw, STATUS).where(F.col("count").isNull()).count() >= 0


def test_binding_by_each_files_own_header(spark, tmp_path):
    from bronzeline.plans.landing import services_bind_by_header

    fields = GOOD_FIELDS
    legacy_header = ";".join(n for n in SERVICES.raw_names if n != "Internet Type")
    legacy_line = ";".join(f for i, f in enumerate(fields) if i != 11)
    rows = [("raw/telco/services/ingest_date=2024-04-01/new.csv", 1, BOM + SERVICES_HEADER.replace("CustomerID", "Customer ID")),
            ("raw/telco/services/ingest_date=2024-04-01/new.csv", 2, ";".join(fields)),
            ("raw/telco/services/ingest_date=2024-04-02/old.csv", 1, legacy_header),
            ("raw/telco/services/ingest_date=2024-04-02/old.csv", 2, legacy_line),
            ("raw/telco/services/ingest_date=2024-04-02/old.csv", 3, ";".join(fields[:5]))]
    root = tmp_path / "landing"
    spark.createDataFrame(rows, "file_path string, line_no int, line string").write.parquet(
        str(root / "services_raw_lines.parquet"))
    got = {(r.ingest_date, r._corrupt is None): r for r in services_bind_by_header(spark, str(root)).collect()}
    new, old = got[("2024-04-01", True)], got[("2024-04-02", True)]
    assert new.customer_id == old.customer_id == "8920-UYROS"
    assert new.internet_type == "Cable" and old.internet_type is None
    assert new.contract == old.contract == "Month-to-Month" and old.monthly_charge == 71.59
    assert got[("2024-04-02", False)].tenure_in_months is None


def test_order_columns_given_by_name_are_carried_once(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", None, "z")], "k string, at int, v string")
    newest = latest_by_key(rows, keys=[("k", F.col("k"))], order=["at"], columns=["k", "at", "v"])
    assert sorted(tuple(r) for r in newest.collect()) == [("a", 2, "y"), ("b", None, "z")]
