"""Month-to-month drift of every bronze column, to notice a changed or misread export before it spoils reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bronzeline.plans.profiles import bronze_tables
from bronzeline.session import new_dir
from bronzeline.sinks.snapshots import read_snapshot, write_snapshot
from bronzeline.specs import INGEST_DATE

#: Keys and their like: new customers and places are expected every month.
NOT_COMPARED = {"customer_id", "id", "zip_code", "lat_long", INGEST_DATE}


def value_counts(df: DataFrame, table_name: str, types: list[tuple[str, str]]) -> DataFrame:
    """Rows of ``df`` per month, column and value; numbers in ``number``, text and booleans in ``text``."""
    entries = []
    for c, kind in types:
        if c not in NOT_COMPARED:
            text = kind in ("string", "boolean")
            entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(text).alias("is_text"),
                                    (F.lit(None) if text else F.col(c)).cast("double").alias("number"),
                                    (F.col(c) if text else F.lit(None)).cast("string").alias("text")))
    return (df.select(F.lit(table_name).alias("table_name"), F.substring(INGEST_DATE, 1, 7).alias("month"), F.inline(F.array(*entries)))
            .where("month is not null").groupBy("table_name", "month", "column_name", "is_text", "number", "text")
            .agg(F.count(F.lit(1)).alias("n")))


def monthly_drift(counts: DataFrame) -> DataFrame:
    """Distance between each column's values in a month and in the table's month before, from ``value_counts``.

    For text it is the share of rows that would have to change, for numbers the greatest difference
    between the shares of rows up to any value.  NULL is the lowest value.
    """
    by_month = Window.partitionBy("table_name", "column_name").orderBy("month")
    months = (counts.groupBy("table_name", "column_name", "month").agg(F.sum("n").alias("rows"))
              .withColumn("previous_month", F.lag("month").over(by_month)).withColumn("previous_rows", F.lag("rows").over(by_month))
              .where("previous_month is not null"))
    # A month's rows count for its own report, and against the next month's.
    sides = months.withColumnRenamed("month", "of_month").select("*", F.inline(F.array(
        F.struct(F.col("of_month").alias("month"), (1 / F.col("rows")).alias("share")),
        F.struct(F.col("previous_month").alias("month"), (-1 / F.col("previous_rows")).alias("share")))))
    report = ["table_name", "of_month", "column_name", "previous_month", "rows", "previous_rows"]
    values = (counts.join(sides, ["table_name", "column_name", "month"])
              .groupBy(*report, "is_text", "number", "text").agg(F.sum(F.col("n") * F.col("share")).alias("more")))
    up_to = F.sum("more").over(Window.partitionBy("table_name", "column_name", "of_month").orderBy("number")
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbers = values.where("not is_text").withColumn("up_to", up_to).groupBy(*report).agg(F.max(F.abs("up_to")).alias("drift"))
    texts = values.where("is_text").groupBy(*report).agg((F.sum(F.abs("more")) / 2).alias("drift"))
    return (numbers.unionByName(texts).withColumnRenamed("of_month", "month")
            .withColumn("drift", F.least(F.round("drift", 12), F.lit(1.0))))  # rounded, so that equal shares give 0


def bronze_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Drift of every column of the five bronze tables in each month that has one before it."""
    path = new_dir(spark, "value-counts")
    counts = None
    for name, df, types in bronze_tables(spark, root):
        of = value_counts(df, name, types)
        counts = of if counts is None else counts.unionByName(of)
    return (monthly_drift(read_snapshot(spark, path, write_snapshot(counts, path)))
            .select("table_name", "month", "column_name", "previous_month", "rows", "previous_rows", "drift"))
