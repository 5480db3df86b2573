"""Gold tables over the current tables: churn by every cut, survival, add-on bundles, segments, restated revenue.

Each job reduces its rows to one per customer (or one per group and customer)
first; what is combined afterwards is bounded by the number of groups, months or
add-ons, not by the number of customers.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bronzeline.functions import rules
from bronzeline.operators.latest import latest_by_key
from bronzeline.plans.analytics import latest_with_churn
from bronzeline.plans.current import (
    latest_services,
    locations_current,
    services_current_by_quarter,
    services_with_lineage,
    status_current_by_quarter,
)
from bronzeline.session import new_dir, shared_root
from bronzeline.sinks.snapshots import read_snapshot, write_snapshot
from bronzeline.sources.landing import services_lines
from bronzeline.specs import CORRUPT, INGEST_DATE

CUBE = ["quarter", "contract", "internet_type", "state"]

#: Add-on services, in alphabetical order.
ADDONS = ["device_protection_plan", "online_backup", "online_security", "premium_tech_support",
          "streaming_movies", "streaming_music", "streaming_tv", "unlimited_data"]


def gold_churn_cube(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Customers, churn and charges for every combination of CUBE columns, with all subtotals.

    ``grouped_by`` names the columns of a row's grouping; the others are NULL.  A customer
    counts once per group, however many quarters it has.  The table is published as a new snapshot under ``target``.
    """
    svc = services_current_by_quarter(spark, root).select(
        "customer_id", "quarter", rules.normalised_text("contract").alias("contract"),
        rules.normalised_text("internet_type").alias("internet_type"), "monthly_charge")
    st = status_current_by_quarter(spark, root).select("customer_id", "quarter", "churn_value")
    loc = locations_current(spark, root).select("customer_id", rules.normalised_text("state").alias("state"))
    cube = churn_cube(svc.join(st, ["customer_id", "quarter"], "left").join(loc, "customer_id", "left"))
    target = target or new_dir(spark, "gold_churn")
    return read_snapshot(spark, target, write_snapshot(cube, target))


def churn_cube(base: DataFrame) -> DataFrame:
    """The cube of ``base`` rows: a customer's quarter with churn_value, monthly_charge and the CUBE columns.

    A customer has one row per quarter and one state, so only contract and internet type take a grouping by customer.
    All other subtotals are sums of groups.
    """
    cuts = [list(some) for n in range(3) for some in combinations(CUBE[1:3], n)]
    sets = [CUBE, *[[*some, "state", "customer_id"] for some in cuts]]
    leavers = F.count_if(F.col("churn_value") == 1)
    by_customer = F.grouping("customer_id") == 0
    counted = base.groupingSets([[F.col(c) for c in some] for some in sets], *CUBE, "customer_id").agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE]).alias("of"),
        F.when(by_customer, 1).otherwise(F.count(F.lit(1))).alias("customers"),
        F.when(by_customer, F.least(leavers, F.lit(1))).otherwise(leavers).alias("churned"),
        F.sum(F.coalesce("monthly_charge", F.lit(0.0))).alias("charges"))
    sums = [F.sum(c).alias(c) for c in ("customers", "churned", "charges")]
    subtotals = {",".join(CUBE): [["quarter", *some] for n in range(4) for some in combinations(CUBE[1:], n)]}
    subtotals |= {",".join([*some, "state"]): [[*some, "state"], some] for some in cuts}
    of = F.create_map(*[x for k, some in subtotals.items() for x in (F.lit(k), F.array(*[F.lit(",".join(s)) for s in some]))])
    cube = (counted.groupBy("of", *CUBE).agg(*sums).withColumn("grouped_by", F.explode(of[F.col("of")]))
            .withColumns({c: F.when(F.array_contains(F.split("grouped_by", ","), c), F.col(c)) for c in CUBE})
            .groupBy("grouped_by", *CUBE).agg(*sums))
    return cube.select("grouped_by", *CUBE, "customers", "churned",
                       (F.col("churned") / F.col("customers")).alias("churn_rate"), "charges")


def churn_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    """Kaplan-Meier estimate, per contract, of the share of customers still subscribed after each month of tenure.

    Customers who have not churned count as long as they were observed, then as censored.
    """
    return survival_by_tenure(latest_with_churn(spark, root))


def survival_by_tenure(customers: DataFrame) -> DataFrame:
    """The survival curves of ``customers`` (contract, tenure_in_months, churned)."""
    per_month = (customers.where(F.col("tenure_in_months") >= 1)
                 .groupBy(rules.normalised_text("contract").alias("contract"), F.col("tenure_in_months").alias("tenure"))
                 .agg(F.count_if("churned").alias("churned"), F.count_if(~F.col("churned")).alias("censored")))
    by_contract = Window.partitionBy("contract")
    at_risk = F.sum(F.col("churned") + F.col("censored")).over(by_contract.orderBy(F.desc("tenure")))
    stay = 1 - F.col("churned") / F.col("at_risk")
    return (per_month.withColumn("at_risk", at_risk)
            .select("contract", "tenure", "at_risk", "churned", "censored",
                    F.product(stay).over(by_contract.orderBy("tenure")).alias("survival")))


def addon_bundles(spark: SparkSession, root: str, min_share: float = 0.05) -> DataFrame:
    """Every set of add-ons that at least ``min_share`` of all customers hold together, and their churn.

    Customers are counted per exact combination, at most 256 rows; only these are expanded to
    all the sets that they contain.  ``lift`` compares a set's share with what independent add-ons would give.
    """
    bit = {c: 1 << i for i, c in enumerate(ADDONS)}
    held = sum((F.when(F.col(c), b).otherwise(0) for c, b in bit.items()), F.lit(0))
    exact = latest_with_churn(spark, root).groupBy(held.alias("held")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("churned").alias("churned"))
    contained = F.filter(F.sequence(F.lit(0), F.lit((1 << len(ADDONS)) - 1)),
                         lambda some: some.bitwiseAND(F.col("held")) == some)
    sets = (exact.withColumn("set", F.explode(contained)).groupBy("set")
            .agg(F.sum("customers").alias("customers"), F.sum("churned").alias("churned")))
    every = Window.partitionBy()
    holders = lambda some: F.max(F.when(F.col("set") == some, F.col("customers"))).over(every)
    shared = sets.select("*", holders(0).alias("all"), *[holders(b).alias(f"with_{c}") for c, b in bit.items()])
    share, in_set = F.col("customers") / F.col("all"), lambda c: F.col("set").bitwiseAND(bit[c]) != 0
    expected = F.lit(1.0)
    for c in ADDONS:
        expected = expected * F.when(in_set(c), F.col(f"with_{c}") / F.col("all")).otherwise(1.0)
    return (shared.where((F.col("set") > 0) & (share >= min_share))
            .select(F.concat_ws(",", *[F.when(in_set(c), F.lit(c)) for c in ADDONS]).alias("addons"),
                    F.bit_count("set").alias("size"), "customers", share.alias("share"), (share / expected).alias("lift"),
                    "churned", (F.col("churned") / F.col("customers")).alias("churn_rate")))


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Each quarter's revenue as known at every month end, and how many customers were added or changed since the last.

    A customer's quarter has one version for each month that delivered it, which holds until the next one.
    Versions are summed per span of months; only these sums are expanded to the months that they cover.
    """
    versions = latest_by_key(
        services_with_lineage(spark, root),
        keys=[("customer_id", F.trim("customer_id")), ("quarter", rules.quarter_key("quarter")),
              ("month", F.trunc(F.to_date(F.col(INGEST_DATE), "yyyy-MM-dd"), "month"))],
        order=[F.col(INGEST_DATE), F.col("file_path"), F.col("line_no")],
        columns=["customer_id", "quarter", "month", "monthly_charge"],
        only=F.col(CORRUPT).isNull() & rules.non_empty_id("customer_id"))
    w = Window.partitionBy("customer_id", "quarter").orderBy("month")
    charge, is_first = F.col("monthly_charge"), F.lag("month").over(w).isNull()
    steps = versions.select("quarter", "month", "monthly_charge", F.add_months(F.lead("month").over(w), -1).alias("until"),
                            is_first.alias("is_first"),
                            (~is_first & ~charge.eqNullSafe(F.lag(charge).over(w))).alias("is_changed"))
    spans = steps.groupBy("quarter", "month", "until").agg(
        F.count(F.lit(1)).alias("customers"), F.sum(F.coalesce(charge, F.lit(0.0))).alias("revenue"),
        F.count_if("is_first").alias("added"), F.count_if("is_changed").alias("changed"))
    until = F.coalesce("until", F.max("month").over(Window.partitionBy()))
    known = (spans.withColumn("until", until)
             .withColumn("at", F.explode(F.sequence("month", "until", F.expr("interval 1 month")))))
    then = lambda c: F.sum(F.when(F.col("at") == F.col("month"), F.col(c)).otherwise(0))
    return (known.groupBy(F.last_day("at").cast("string").alias("month_end"), "quarter")
            .agg(F.sum("customers").alias("customers"), F.sum("revenue").alias("monthly_revenue"),
                 then("added").alias("added"), then("changed").alias("changed")))


FEATURES = ["tenure_in_months", "monthly_charge", "avg_monthly_gb_download", "addons"]


def customer_segments(spark: SparkSession, root: str, k: int = 5, tries: int = 3) -> DataFrame:
    """Customers in ``k`` segments of similar FEATURES, by k-means over standardised values.

    A NULL counts as the mean.  Of ``tries`` starts the one with the least squared distances is kept.
    No customers give no rows.
    """
    addons = sum((F.when(F.col(c), 1).otherwise(0) for c in ADDONS), F.lit(0))
    shared_root(spark)
    rows = (latest_services(services_lines(spark, root))
            .select("customer_id", *FEATURES[:3], addons.alias("addons")).checkpoint())
    stats = rows.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("deviation")).alias(c) for c in FEATURES]).first()
    if stats["addons"]["mean"] is None:
        return rows.withColumn("segment", F.lit(0))
    scaled = [F.coalesce((F.col(c) - F.lit(stats[c]["mean"])) / F.lit(stats[c]["deviation"] or 1.0), F.lit(0.0)).alias(f"scaled_{c}")
              for c in FEATURES]
    points = (VectorAssembler(inputCols=[f"scaled_{c}" for c in FEATURES], outputCol="point")
              .transform(rows.select("*", *scaled)).select(*rows.columns, "point"))
    models = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, featuresCol="point", predictionCol="segment").fit(points)
              for seed in range(tries)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(points).drop("point")
