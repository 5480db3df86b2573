"""Cleaning rules on hand-made values, including the awkward ones."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bronzeline.functions import rules


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


@pytest.mark.parametrize("token, expected", [
    ("Yes", True), (" YES ", True), ("y", True), ("TRUE", True), ("t", True), ("1", True),
    ("No", False), ("0", False), ("maybe", False), ("1.0", False), ("", False), ("\tyes", False),
    (None, None),
])
def test_flag(spark, token, expected):
    assert _one(spark, rules.flag, [token]) == [expected]


@pytest.mark.parametrize("text, expected", [
    ("12,5", 12.5), ("12.5", 12.5), (" 12,5 ", 12.5), ("-0,75", -0.75), ("1,234", 1.234),
    ("1.234,56", None), ("1 234,5", None), ("abc", None), ("", None), ("1d", None), (None, None),
])
def test_decimal(spark, text, expected):
    assert _one(spark, rules.decimal, [text]) == [expected]


@pytest.mark.parametrize("text, expected", [
    ("12 345", 12345), ("12345", 12345), ("54 492", 54492), ("-7", -7), ("+7", 7),
    ("3 000 000 000", None), ("1.5", None), ("12.0", None), ("abc", None), ("", None),
    ("54\u00a0492", None), (None, None),
])
def test_integer(spark, text, expected):
    assert _one(spark, rules.integer, [text]) == [expected]


@pytest.mark.parametrize("text, expected", [
    ("2024-01-31", True), ("2024-02-29", True), ("2023-02-29", False), ("2024-13-01", False),
    ("2024-02-30", False), ("2024-2-3", False), ("20240101", False), ("", False), (None, False),
    ("2024-01-01\n", False), ("2024-1-01 ", False), ("0000-01-01", False),
])
def test_calendar_date(spark, text, expected):
    assert _one(spark, rules.is_calendar_date, [text]) == [expected]


@pytest.mark.parametrize("line, expected", [
    ("a;b;c", 3), ('a;"b;c";d', 3), ('"x;y";"z"', 2), ("", 1), ("a;;", 3), (";", 2),
])
def test_field_count(spark, line, expected):
    assert _one(spark, rules.csv_field_count, [line]) == [expected]


def test_typed_casts_keep_only_plain_numbers(spark):
    assert _one(spark, rules.typed_int, ["12", " 12", "12,0", "x"]) == [12, None, None, None]
    assert _one(spark, rules.typed_double, ["12.5", "12,5", "12", " 1"]) == [12.5, None, 12.0, None]


def test_folder_value(spark):
    paths = ["raw/telco/services/ingest_date=2024-07-15/a.csv", "raw/x/ingest_date=2024-13-01/b.csv"]
    assert _one(spark, rules.folder_value, paths) == ["2024-07-15", "2024-13-01"]


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=-(2**31), max_value=2**31 - 1))
def test_integer_round_trip_of_space_grouped_text(spark, n):
    grouped = f"{n:,}".replace(",", " ")
    assert _one(spark, rules.integer, [grouped]) == [n]


@settings(max_examples=25, deadline=None)
@given(st.decimals(min_value=-10**6, max_value=10**6, places=2, allow_nan=False, allow_infinity=False))
def test_decimal_round_trip_of_comma_text(spark, d):
    text = format(d, "f").replace(".", ",")
    assert _one(spark, rules.decimal, [text]) == [float(d)]
