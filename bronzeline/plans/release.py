"""Customer records for outside analysts: no ids, and never fewer than k customers alike."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bronzeline.functions import rules
from bronzeline.plans.analytics import latest_with_churn
from bronzeline.plans.current import demographics_current, locations_current
from bronzeline.session import new_dir
from bronzeline.sinks.snapshots import read_snapshot, write_snapshot

ZIP_LENGTH = 5
ALIKE = ["zip_code", "age_from", "gender"]


class Release(NamedTuple):
    """Released rows and the number of customers held back because too few are like them."""

    rows: DataFrame
    withheld: int


def coarsened(customers: DataFrame, k: int) -> DataFrame:
    """``customers`` with ``zip_length``: how much of the zip code at least ``k`` alike share, NULL if too few do.

    Zip codes are shortened a character at a time, and only for customers not yet released.  Customers
    with equal ALIKE columns share their fate, so the rounds run over counts of such groups.
    """
    groups = customers.groupBy(*ALIKE).agg(F.count(F.lit(1)).alias("n")).withColumn("zip_length", F.lit(None).cast("int"))
    for length in range(ZIP_LENGTH, -1, -1):
        left = F.when(F.col("zip_length").isNull(), F.col("n"))
        alike = Window.partitionBy(*([F.substring("zip_code", 1, length)] if length else []), "age_from", "gender")
        groups = (groups.withColumn("left", F.sum(left).over(alike))
                  .withColumn("zip_length", F.coalesce("zip_length", F.when(F.col("left") >= k, F.lit(length)))))
    of = groups.select(*[F.col(c).alias(f"of_{c}") for c in ALIKE], "zip_length")
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in ALIKE]
    return customers.join(of, same).drop(*[f"of_{c}" for c in ALIKE])


def release_customers(spark: SparkSession, root: str, target: str, k: int = 10) -> Release:
    """Write each customer's contract and churn with age group, gender and zip area, as a new snapshot under ``target``."""
    people = demographics_current(spark, root).select(
        "customer_id", (F.floor(F.col("age") / 10) * 10).alias("age_from"), rules.normalised_text("gender").alias("gender"))
    customers = (latest_with_churn(spark, root).select("customer_id", rules.normalised_text("contract").alias("contract"), "churned")
                 .join(people, "customer_id", "left")
                 .join(locations_current(spark, root).select("customer_id", "zip_code"), "customer_id", "left").drop("customer_id"))
    work = new_dir(spark, "release-customers")
    customers = read_snapshot(spark, work, write_snapshot(customers, work))
    area = F.when(F.col("zip_length") > 0, F.expr("substring(zip_code, 1, zip_length)"))
    released = (coarsened(customers, k).where("zip_length is not null")
                .select("zip_length", area.alias("zip"), "age_from", "gender", "contract", "churned"))
    rows = read_snapshot(spark, target, write_snapshot(released, target))
    return Release(rows, customers.count() - rows.count())


def anonymous_customer_release(spark: SparkSession, root: str, target: str | None = None, k: int = 10) -> DataFrame:
    """The rows of a release of all customers."""
    return release_customers(spark, root, target or new_dir(spark, "customer_release"), k).rows
