"""The silver layer: the five current tables, with every bronze row accounted for.

All silver tables and their rejected rows are published in one version of a lake.
The winners are picked with the source file and line, or the raw fields, of each bronze row, so the layer is built from the
landing tables that bronze was loaded from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeline.functions import rules
from bronzeline.plans import current
from bronzeline.plans.lake import bronze_rows
from bronzeline.session import new_dir
from bronzeline.sinks.lake import Lake
from bronzeline.specs import ALL_TABLES, CORRUPT, INGEST_DATE, POPULATION, SERVICES, TableSpec

REJECTED_DDL = f"reason string, bronze_row string, {INGEST_DATE} string"

CURRENT = {
    "services": current.services_current_by_quarter,
    "status": current.status_current_by_quarter,
    "demographics": current.demographics_current,
    "locations": current.locations_current,
    "population": current.population_current,
}


def reason(table: TableSpec) -> Column:
    """Why a bronze row can't become a silver row; NULL if it can."""
    if table is POPULATION:
        return F.when(F.col("zip_code").isNull(), "no zip code")
    no_id = F.when(~rules.non_empty_id("customer_id"), "no customer id")
    return F.when(F.col(CORRUPT).isNotNull(), "malformed line").otherwise(no_id) if table is SERVICES else no_id


def rejected_rows(spark: SparkSession, root: str, table: TableSpec) -> DataFrame:
    """Bronze rows without a silver key, as JSON with the reason."""
    return (bronze_rows(spark, root, table).withColumn("reason", reason(table)).where("reason is not null")
            .select("reason", F.to_json(F.struct(F.expr("* except (reason)"))).alias("bronze_row"), INGEST_DATE))


def build_silver(lake: Lake, root: str) -> int:
    """Replace the whole silver layer by one built from everything delivered, in one version."""
    after, parts = lake.version(), []
    for table in ALL_TABLES:
        parts += lake.write(table.name, CURRENT[table.name](lake.spark, root))
        parts += lake.write(f"{table.name}_rejected", rejected_rows(lake.spark, root, table))
    return lake.publish("build", parts, lake.parts(after), after)


def read_silver(lake: Lake, table: TableSpec, version: int | None = None) -> DataFrame:
    return lake.read(table.name, table.bronze_ddl(), version)


def silver_report(lake: Lake, root: str) -> DataFrame:
    """Per table and batch date: its bronze rows, and how many were rejected, superseded by others and kept."""
    spark, silver = lake.spark, lake.rows_by_date()
    bronze = None
    for table in ALL_TABLES:
        counted = bronze_rows(spark, root, table).groupBy(INGEST_DATE).agg(F.count(F.lit(1)).alias("bronze_rows")).select(F.lit(table.name).alias("table_name"), "*")
        bronze = counted if bronze is None else bronze.unionByName(counted)
    is_rejected = F.col("table_name").endswith("_rejected")
    ended = silver.groupBy(F.regexp_replace("table_name", "_rejected$", "").alias("table_name"), INGEST_DATE).agg(
        F.sum(F.when(is_rejected, F.col("rows"))).alias("r"), F.sum(F.when(~is_rejected, F.col("rows"))).alias("k"))
    rejected, kept = F.coalesce("r", F.lit(0)), F.coalesce("k", F.lit(0))
    return (bronze.join(ended, ["table_name", INGEST_DATE], "left")
            .select("table_name", INGEST_DATE, "bronze_rows", rejected.alias("rejected"),
                    (F.col("bronze_rows") - rejected - kept).alias("superseded"), kept.alias("kept")))


def silver_layer_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the silver layer at ``target`` and account for every bronze row."""
    lake = Lake(spark, target or new_dir(spark, "silver"))
    build_silver(lake, root)
    return silver_report(lake, root)
