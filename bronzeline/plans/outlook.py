"""What is known about customers' future: training rows for churn models, and expected months and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bronzeline.functions import rules
from bronzeline.operators.latest import latest_by_key
from bronzeline.plans.analytics import QUARTERS, latest_with_churn
from bronzeline.plans.current import current_status, keyed_rows, services_with_lineage, status_keys, versions_per_date
from bronzeline.plans.gold import survival_by_tenure
from bronzeline.session import new_dir
from bronzeline.sinks.snapshots import read_snapshot, write_snapshot
from bronzeline.sources.landing import read_raw
from bronzeline.specs import CORRUPT, DEMOGRAPHICS, INGEST_DATE, LOCATIONS, STATUS

SERVICE_FEATURES = ["contract", "tenure_in_months", "monthly_charge"]


def churn_training_set(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Each customer and quarter with its outcome and what was known before ``as_of``, when it was first delivered.

    Deliveries are first reduced to one row per customer and date, so that a window over one
    customer holds no more rows than there are dates, however often the customer was delivered.
    An outcome stands before the deliveries of its own date and sees only earlier ones.
    The table is published as a new snapshot under ``target``.
    """
    raw = read_raw(spark, root, STATUS)
    status = keyed_rows(raw, STATUS, status_keys())
    first = status.groupBy("customer_id", "quarter").agg(F.min(INGEST_DATE).alias("as_of"))
    outcomes = (current_status(raw).where(F.col("quarter").isin(QUARTERS) & F.col("churn_value").isin(0, 1))
                .select("customer_id", "quarter", (F.col("churn_value") == 1).alias("churned"))
                .join(first, ["customer_id", "quarter"]))

    services = latest_by_key(
        services_with_lineage(spark, root), keys=[("customer_id", F.trim("customer_id")), (INGEST_DATE, F.col(INGEST_DATE))],
        order=[F.col("file_path"), F.col("line_no")], columns=["customer_id", INGEST_DATE, *SERVICE_FEATURES],
        only=F.col(CORRUPT).isNull() & rules.non_empty_id("customer_id"))
    score = F.col("satisfaction_score")
    scores = status.groupBy("customer_id", INGEST_DATE).agg(*[
        how(F.when(F.col("quarter") == q, score)).alias(f"{name}_{q}")
        for q in QUARTERS for how, name in ((F.sum, "sum"), (F.count, "count"))])
    deliveries = [
        services.select("customer_id", INGEST_DATE, F.struct(*SERVICE_FEATURES).alias("service")),
        versions_per_date(read_raw(spark, root, DEMOGRAPHICS), DEMOGRAPHICS).select("customer_id", INGEST_DATE, F.struct("age").alias("person")),
        versions_per_date(read_raw(spark, root, LOCATIONS), LOCATIONS).select("customer_id", INGEST_DATE, F.struct("zip_code").alias("address")),
        scores,
    ]
    events = outcomes.withColumn(INGEST_DATE, F.col("as_of"))
    for d in deliveries:
        events = events.unionByName(d.where(F.col(INGEST_DATE).isNotNull()), allowMissingColumns=True)

    before = (Window.partitionBy("customer_id").orderBy(INGEST_DATE, F.col("churned").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = events.select(
        "customer_id", "quarter", "as_of", "churned",
        *[F.last(c, ignorenulls=True).over(before).alias(c) for c in ("service", "person", "address")],
        *[F.sum(f"{name}_{q}").over(before).alias(f"{name}_{q}") for q in QUARTERS for name in ("sum", "count")])
    earlier = lambda name: sum((F.when(F.col("quarter") > q, F.coalesce(f"{name}_{q}", F.lit(0))).otherwise(0) for q in QUARTERS), F.lit(0))
    rows = known.where("churned is not null").select(
        "customer_id", "quarter", "as_of", "churned", *[F.col(f"service.{c}") for c in SERVICE_FEATURES], "person.age", "address.zip_code",
        F.when(earlier("count") > 0, earlier("sum") / earlier("count")).alias("satisfaction"))
    target = target or new_dir(spark, "churn_training")
    return read_snapshot(spark, target, write_snapshot(rows, target))


def customer_value_forecast(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Months that each remaining customer is expected to stay out of the next ``months``, and the revenue they bring.

    The expectation follows the survival curve of the customer's contract from the customer's tenure on;
    beyond the longest tenure seen, the curve stays level.
    """
    path = new_dir(spark, "customer-tenures")
    customers = read_snapshot(spark, path, write_snapshot(
        latest_with_churn(spark, root).where(F.col("tenure_in_months") >= 1)
        .select("customer_id", "contract", "tenure_in_months", "monthly_charge", "churned"), path))
    by_tenure = Window.partitionBy("contract").orderBy("tenure")
    ahead = by_tenure.rangeBetween(1, months)
    # Each step down at a later tenure is missing from that month to the last.
    step = F.col("survival") - F.lag("survival").over(by_tenure)
    lost = F.sum("step").over(ahead) * (F.col("tenure") + months + 1) - F.sum(F.col("step") * F.col("tenure")).over(ahead)
    expected = (survival_by_tenure(customers).withColumn("step", step).withColumn("lost", F.coalesce(lost, F.lit(0.0)))
                .where("survival > 0")  # nobody is left to forecast where it is 0
                .select(F.col("contract").alias("of_contract"), F.col("tenure").alias("of_tenure"),
                        (months + F.col("lost") / F.col("survival")).alias("expected_months")))
    staying = customers.where("not churned").select(
        "customer_id", rules.normalised_text("contract").alias("contract"), F.col("tenure_in_months").alias("tenure"), "monthly_charge")
    return (staying.join(expected, F.col("contract").eqNullSafe(F.col("of_contract")) & (F.col("tenure") == F.col("of_tenure")))
            .select("customer_id", "contract", "tenure", "monthly_charge", "expected_months",
                    (F.col("monthly_charge") * F.col("expected_months")).alias("expected_revenue")))
