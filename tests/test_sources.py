"""Delimited-file readers on small files the tests write themselves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from bronzeline.sources import csv as readers
from bronzeline.specs import BOM, CORRUPT

SCHEMA = StructType([StructField("k", IntegerType()), StructField("name", StringType()),
                     StructField("zip", StringType())])


def _write(path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_typed_scan_binds_by_position(spark, tmp_path):
    f = _write(tmp_path / "a.csv", BOM + "K;Name;Zip\n1;Ann;01026\n2;\"Bo;b\";\n")
    rows = readers.csv_scan_typed(spark, f, SCHEMA).orderBy("k").collect()
    assert [tuple(r) for r in rows] == [(1, "Ann", "01026"), (2, "Bo;b", None)]


def test_typed_scan_reads_numbers_as_the_parser_does(spark, tmp_path):
    # Odd numbers made up for the test.
    values = ["7", "+7", "-07", " 7", "7 ", "31.0", "2147483648", "\u0663", "12,5", "12.5", "12.", ".5", "1e3", "5d", " 2.5 ", "1 000", "NaN",
              "nan", "Inf", "inf", "-Inf", "Infinity", "0x1p3", "", '""', '"7"', '"\\"7\\""', '"7;5"', "x", "7\u2028"]
    f = _write(tmp_path / "n.csv", "name;i;d\n" + "".join(f"{n};{v};{v}\n" for n, v in enumerate(values)) + "short;7\n")
    schema = StructType([StructField("name", StringType()), StructField("i", IntegerType()), StructField("d", DoubleType())])
    read = readers.csv_scan_typed(spark, f, schema)
    expected = spark.read.csv(f, schema=schema, sep=";", header=True)
    assert read.schema == expected.schema
    assert [str(r) for r in read.collect()] == [str(r) for r in expected.collect()]
    # The parser itself converts nothing, since each text that is no number would cost it an exception.
    assert "ReadSchema: struct<name:string,i:string,d:string>" in read._jdf.queryExecution().toString()


def test_typed_scan_checks_header_on_request(spark, tmp_path):
    f = _write(tmp_path / "b.csv", "zip;name;k\n01026;Ann;1\n")
    assert readers.csv_scan_typed(spark, f, SCHEMA).count() == 1
    with pytest.raises(Exception):
        readers.csv_scan_typed(spark, f, SCHEMA, check_header=True).collect()


def test_permissive_scan_keeps_malformed_rows(spark, tmp_path):
    f = _write(tmp_path / "c.csv", "k;name;zip\n1;Ann;01026\n2;Bob\n3;Cy;1;extra\nx;Di;2\n")
    df = readers.csv_scan_permissive(spark, f, SCHEMA)
    rows = {r["name"]: r for r in df.collect()}
    assert rows["Ann"][CORRUPT] is None
    assert rows["Bob"]["zip"] is None and rows["Bob"][CORRUPT] == "2;Bob"
    assert rows["Cy"][CORRUPT] == "3;Cy;1;extra"
    assert rows["Di"]["k"] is None and rows["Di"][CORRUPT] == "x;Di;2"
    assert df.select("name").count() == 4
    # Reading every column flags all three bad rows; a query that reads only some
    # columns still flags wrong field counts, but not a bad value in an unread column.
    assert len(df.where(F.col(CORRUPT).isNotNull()).collect()) == 3
    assert len(df.where(F.col(CORRUPT).isNotNull()).select("name", CORRUPT).collect()) == 2


def test_header_only_file_has_no_rows(spark, tmp_path):
    f = _write(tmp_path / "d.csv", "k;name;zip\n")
    assert readers.csv_scan_typed(spark, f, SCHEMA).count() == 0


def test_inferred_and_directory_scans(spark, tmp_path):
    _write(tmp_path / "dir" / "p1.csv", "k,name\n1,Ann\n")
    _write(tmp_path / "dir" / "p2.csv", "k,name\n2,Bob\n3,Cy\n")
    inferred = readers.csv_scan_inferred(spark, str(tmp_path / "dir" / "p2.csv"))
    assert dict(inferred.dtypes)["k"] == "int"
    plain = readers.csv_scan_directory(spark, str(tmp_path / "dir"))
    assert dict(plain.dtypes) == {"k": "string", "name": "string"}
    assert sorted(r["name"] for r in plain.collect()) == ["Ann", "Bob", "Cy"]


def test_landing_scan_prunes_to_one_date(spark, tmp_path):
    root = tmp_path / "raw"
    _write(root / "svc" / "ingest_date=2024-01-01" / "a.csv", "k;name;zip\n1;Ann;1\n")
    _write(root / "svc" / "ingest_date=2024-01-02" / "b.csv", "k;name;zip\n2;Bob;2\n3;Cy;3\n")
    df = readers.landing_scan(spark, str(root), "svc", SCHEMA, ingest_date="2024-01-02")
    assert sorted((r["name"], r["ingest_date"]) for r in df.collect()) == [("Bob", "2024-01-02"),
                                                                           ("Cy", "2024-01-02")]
    assert dict(df.dtypes)["ingest_date"] == "string"
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2024-01-02" in plan


def test_daily_bronze_job_from_files(spark, tmp_path):
    from bronzeline.plans.bronze import bronze_population, bronze_status

    f = _write(tmp_path / "pop" / "p.csv", BOM + "ID;Zip Code;Population\n1;01026;54 492\n2;01050;21\n3;x\n")
    rows = bronze_population(spark, f, "2024-01-02", keep_corrupt=True).orderBy("id").collect()
    assert [(r.id, r.zip_code, r.population, r.ingest_date) for r in rows] == [
        ("1", "01026", 54492, "2024-01-02"), ("2", "01050", 21, "2024-01-02"), ("3", "x", None, "2024-01-02")]
    assert rows[2][CORRUPT] == "3;x" and rows[0][CORRUPT] is None
    with pytest.raises(ValueError):
        bronze_status(spark, f, "2024-02-30")


def test_strict_header_load_fails_on_odd_headers(spark, small):
    from bronzeline.plans.bronze import load_services

    with pytest.raises(ValueError):
        load_services(spark, small, strict_header=True)
