"""Profiles of the bronze rows: distinct values, previews, NULLs, numeric ranges and column cardinalities.

They profile the rows the bronze loads produce, computed in the same plan
from the landing tables, so a profile never needs a write first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeline.operators.bronze import bronze_types, services_bronze, table_bronze
from bronzeline.operators.profiling import column_profile, distinct_values, null_profile, numeric_summary
from bronzeline.sources.landing import read_raw, services_lines, split_services
from bronzeline.specs import (
    CORRUPT,
    DECIMAL,
    DEMOGRAPHICS,
    INGEST_DATE,
    INTEGER,
    LOCATIONS,
    POPULATION,
    SERVICES,
    STATUS,
)


def services_rows(spark: SparkSession, root: str, lineage: bool = False) -> DataFrame:
    """The rows bronze_services_load produces, without writing them."""
    return services_bronze(split_services(services_lines(spark, root)), lineage=lineage)


def distinct_contract_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct contract values of bronze services exactly as stored; NULL is one value."""
    return distinct_values(services_rows(spark, root), "contract")


def distinct_internet_types(spark: SparkSession, root: str) -> DataFrame:
    """Distinct internet type values of bronze services exactly as stored; NULL is one value."""
    return distinct_values(services_rows(spark, root), "internet_type")


def preview_bronze_services(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` bronze services rows by customer id (code point, NULL last), date, file and line."""
    rows = services_rows(spark, root, lineage=True)
    order = [F.col("customer_id").asc_nulls_last(), F.col(INGEST_DATE), F.col("file_path"), F.col("line_no")]
    return rows.orderBy(*order).limit(n).select(*SERVICES.bronze_names, INGEST_DATE)


def bronze_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per batch date and bronze services column: rows and NULL values after cleaning."""
    return null_profile(services_rows(spark, root), INGEST_DATE, SERVICES.bronze_names)


def bronze_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, minimum, maximum and mean of each numeric services column over well-formed rows."""
    rows = services_rows(spark, root).where(F.col(CORRUPT).isNull())
    numeric = [c.bronze for c in SERVICES.columns if c.rule in (INTEGER, DECIMAL)]
    return numeric_summary(rows, numeric)


def bronze_tables(spark: SparkSession, root: str) -> list[tuple[str, DataFrame, list[tuple[str, str]]]]:
    """(name, rows, column types) of the five bronze tables, as their loads would write them."""
    out = [("services", services_rows(spark, root).drop(CORRUPT), bronze_types(SERVICES))]
    for t in (STATUS, DEMOGRAPHICS, LOCATIONS, POPULATION):
        out.append((t.name, table_bronze(read_raw(spark, root, t), t), bronze_types(t)))
    return out


def bronze_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze column of the five tables: type, rows, NULLs and exact distinct non-NULL values."""
    out = None
    for name, df, types in bronze_tables(spark, root):
        p = column_profile(df, name, types)
        out = p if out is None else out.unionByName(p)
    return out


def approx_column_profile(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """As bronze_column_profile with distinct values estimated by HyperLogLog++ (1% standard error)."""
    out = None
    for name, df, types in bronze_tables(spark, root):
        p = column_profile(df, name, types, approx_rsd=rsd).select(
            "table_name", "column_name", "rows", "nulls",
            F.col("distinct_values").cast("double").alias("approx_distinct"))
        out = p if out is None else out.unionByName(p)
    return out
