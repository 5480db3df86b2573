"""Churn, revenue, adoption and address analytics over the current tables.

Each job reads the landing folder, derives the current tables it needs
(:mod:`bronzeline.plans.current`) and aggregates them.  A customer "churned"
when any of its current status rows has churn_value 1; customers without
status rows did not churn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bronzeline.functions import rules
from bronzeline.operators.bronze import table_bronze
from bronzeline.plans.current import (
    demographics_current,
    latest_services,
    locations_current,
    population_current,
    services_current_by_quarter,
    status_current_by_quarter,
)
from bronzeline.sources.landing import read_raw, services_lines
from bronzeline.specs import FLAG, LOCATIONS, SERVICES, STATUS

QUARTERS = ["Q1", "Q2", "Q3", "Q4"]


def churned_customers(status_current: DataFrame) -> DataFrame:
    """One row per customer of the current status table: ``churned`` when any row has churn_value 1."""
    return status_current.groupBy("customer_id").agg(
        F.coalesce(F.max(F.col("churn_value") == 1), F.lit(False)).alias("churned"))


def _with_churn(customers: DataFrame, churned: DataFrame) -> DataFrame:
    return (customers.join(churned, "customer_id", "left")
            .withColumn("churned", F.coalesce(F.col("churned"), F.lit(False))))


def _rate_by(df: DataFrame, group: str) -> DataFrame:
    return (df.groupBy(group).agg(F.count(F.lit(1)).alias("customers"),
                                  F.count_if(F.col("churned")).alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))


def latest_with_churn(spark: SparkSession, root: str) -> DataFrame:
    return _with_churn(latest_services(services_lines(spark, root)), churned_customers(status_current_by_quarter(spark, root)))


def churn_rate_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter of the current status rows: customers, churned (churn_value 1) and churn rate."""
    st = status_current_by_quarter(spark, root)
    return (st.groupBy("quarter").agg(F.count(F.lit(1)).alias("customers"),
                                      F.count_if(F.col("churn_value") == 1).alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))


def churn_rate_by_contract(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate per contract (trimmed, lower-cased) of each customer's latest quarter."""
    df = latest_with_churn(spark, root).withColumn("contract", rules.normalised_text("contract"))
    return _rate_by(df, "contract")


def churn_rate_by_internet_type(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate per internet type (trimmed, lower-cased) of each customer's latest quarter."""
    df = latest_with_churn(spark, root).withColumn("internet_type", rules.normalised_text("internet_type"))
    return _rate_by(df, "internet_type")


def churn_by_tenure_band(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate per twelve-month tenure band (1, 13, 25, ...) of each customer's latest quarter."""
    t = F.col("tenure_in_months")
    band = F.when(t > 0, (F.floor((t - 1) / 12) * 12 + 1).cast("int"))
    return _rate_by(latest_with_churn(spark, root).withColumn("band", band), "band")


def churn_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate of senior (65 or older) and younger customers of the current demographics."""
    demo = demographics_current(spark, root).select(
        "customer_id", F.when(F.col("age").isNotNull(), F.col("age") >= 65).alias("senior"))
    df = _with_churn(demo, churned_customers(status_current_by_quarter(spark, root)))
    return _rate_by(df, "senior")


def revenue_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter of the current services rows: customers, billed rows, revenue, average charge, refunds."""
    svc = services_current_by_quarter(spark, root)
    out = svc.groupBy("quarter").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("monthly_charge").alias("billed"),
        F.sum("monthly_charge").alias("monthly_revenue"),
        F.sum(F.coalesce(F.col("total_refunds"), F.lit(0.0))).alias("refunds"))
    return out.select("quarter", "customers", "billed", "monthly_revenue",
                      F.when(F.col("billed") > 0, F.col("monthly_revenue") / F.col("billed")).alias("avg_charge"),
                      "refunds")


def satisfaction_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Current status rows per (quarter, satisfaction score, churn value); NULLs form their own groups."""
    return (status_current_by_quarter(spark, root)
            .groupBy("quarter", "satisfaction_score", "churn_value").agg(F.count(F.lit(1)).alias("rows")))


def top_churn_reasons(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent churn reasons (trimmed) of churned rows, with their most frequent category."""
    st = (status_current_by_quarter(spark, root)
          .where((F.col("churn_value") == 1) & F.col("churn_reason").isNotNull())
          .select(F.trim("churn_reason").alias("reason"), "churn_category"))
    pairs = st.groupBy("reason", "churn_category").agg(F.count(F.lit(1)).alias("c"))
    per_reason = pairs.groupBy("reason").agg(
        F.sum("c").alias("rows"),
        F.min(F.when(F.col("churn_category").isNotNull(),
                     F.struct((-F.col("c")).alias("neg"), F.col("churn_category").alias("cat")))).alias("_top"))
    top = per_reason.orderBy(F.col("rows").desc(), F.col("reason").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("reason").asc()))
    return top.select("reason", F.col("rows").cast("bigint").alias("rows"), rank.cast("int").alias("rank"),
                      F.col("_top.cat").alias("top_category"))


def churn_score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Per churn score decile (0..9): rows, mean delivered score and observed churn rate."""
    st = status_current_by_quarter(spark, root).where(
        F.col("churn_score").isNotNull() & F.col("churn_value").isNotNull())
    decile = F.least(F.floor(F.col("churn_score") / 10), F.lit(9)).cast("int")
    return st.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("churn_score").alias("mean_score"),
        F.avg("churn_value").alias("churn_rate"))


def cltv_category_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Bronze status rows whose CLTV lies outside the 'A-B' range its category names."""
    st = table_bronze(read_raw(spark, root, STATUS), STATUS)
    cat = F.trim("cltv_category")
    pattern = r"^(-?[0-9]+)-(-?[0-9]+)$"
    lo = F.regexp_extract(cat, pattern, 1).cast("double")
    hi = F.regexp_extract(cat, pattern, 2).cast("double")
    checked = st.where(cat.rlike(pattern))
    bad = F.col("cltv").isNull() | (F.col("cltv") < lo) | (F.col("cltv") >= hi + 1)
    return checked.where(bad).select("customer_id", "quarter", "ingest_date", "cltv", "cltv_category")


def customers_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Current customers per (state, city), names compared ignoring case and surrounding spaces."""
    loc = locations_current(spark, root)
    return (loc.groupBy(rules.normalised_text("state").alias("state"), rules.normalised_text("city").alias("city"))
            .agg(F.count(F.lit(1)).alias("customers"), F.count("zip_code").alias("with_zip")))


def zip_penetration(spark: SparkSession, root: str) -> DataFrame:
    """Current customers per matched zip code, and per thousand residents.

    Customers are counted per zip before the join, so the join pairs two
    tables of at most one row per zip code.
    """
    per_zip = (locations_current(spark, root).where(F.col("zip_code").isNotNull())
               .groupBy("zip_code").agg(F.count(F.lit(1)).alias("customers")))
    pop = population_current(spark, root).select("zip_code", "population")
    out = per_zip.join(pop, "zip_code")
    per_k = F.when(F.col("population") != 0, 1000 * F.col("customers") / F.col("population"))
    return out.select("zip_code", "customers", "population", per_k.alias("per_thousand"))


def unmatched_zip_codes(spark: SparkSession, root: str) -> DataFrame:
    """Current customer zip codes without a population record, and whether zero-padding would match."""
    per_zip = (locations_current(spark, root).where(F.col("zip_code").isNotNull())
               .groupBy("zip_code").agg(F.count(F.lit(1)).alias("customers")))
    known = population_current(spark, root).select("zip_code")
    missing = per_zip.join(known, "zip_code", "left_anti")
    padded = F.when(F.col("zip_code").rlike(r"^[0-9]{1,4}$"), F.lpad("zip_code", 5, "0"))
    hits = known.select(F.col("zip_code").alias("_padded"), F.lit(True).alias("_hit"))
    return (missing.withColumn("_padded", padded).join(hits, "_padded", "left")
            .select("zip_code", "customers", F.coalesce(F.col("_hit"), F.lit(False)).alias("padded_match")))


def lat_long_mismatch(spark: SparkSession, root: str, tolerance: float = 0.000001) -> DataFrame:
    """Bronze location rows whose combined 'Lat Long' text disagrees with latitude and longitude."""
    loc = table_bronze(read_raw(spark, root, LOCATIONS), LOCATIONS).where(
        F.col("lat_long").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    comma = F.instr("lat_long", ",")
    first = F.when(comma > 0, rules.plain_number(F.substring_index("lat_long", ",", 1)))
    second = F.when(comma > 0, rules.plain_number(F.expr("substring(lat_long, instr(lat_long, ',') + 1)")))
    bad = (first.isNull() | second.isNull() | (F.abs(first - F.col("latitude")) > tolerance)
           | (F.abs(second - F.col("longitude")) > tolerance))
    return loc.where(bad).select("customer_id", "ingest_date", "lat_long", "latitude", "longitude")


def _quarterly(spark: SparkSession, root: str) -> DataFrame:
    return services_current_by_quarter(spark, root).where(F.col("quarter").isin(*QUARTERS))


def contract_changes(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose normalised contract differs between a quarter and the next quarter present."""
    svc = _quarterly(spark, root).select("customer_id", "quarter",
                                         rules.normalised_text("contract").alias("contract"))
    w = Window.partitionBy("customer_id").orderBy("quarter")
    nxt = svc.select("customer_id", F.col("quarter").alias("from_quarter"), F.col("contract").alias("from_contract"),
                     F.lead("quarter").over(w).alias("to_quarter"), F.lead("contract").over(w).alias("to_contract"))
    return (nxt.where(F.col("to_quarter").isNotNull() & ~F.col("from_contract").eqNullSafe(F.col("to_contract")))
            .select("customer_id", "from_quarter", "to_quarter", "from_contract", "to_contract"))


def charges_consistency(spark: SparkSession, root: str, low: float = 0.8, high: float = 1.25) -> DataFrame:
    """Current services rows whose total charges stray from monthly charge times tenure."""
    svc = services_current_by_quarter(spark, root, fields=["tenure_in_months", "monthly_charge", "total_charges"])
    expected = F.col("monthly_charge") * F.col("tenure_in_months")
    rows = svc.where(F.col("monthly_charge").isNotNull() & F.col("tenure_in_months").isNotNull()
                     & F.col("total_charges").isNotNull() & (expected > 0))
    rows = rows.withColumn("ratio", F.col("total_charges") / expected)
    return (rows.where((F.col("ratio") < low) | (F.col("ratio") > high))
            .select("customer_id", "quarter", "monthly_charge", "tenure_in_months", "total_charges", "ratio"))


def service_adoption_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter and services flag column: customers, known flags, adopters and their share."""
    svc = services_current_by_quarter(spark, root)
    flags = SERVICES.names_with_rule(FLAG)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(flags):
        aggs += [F.count(c).alias(f"_k{i}"), F.count_if(F.col(c)).alias(f"_a{i}")]
    g = svc.groupBy("quarter").agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("customers"),
                        F.col(f"_k{i}").alias("known"), F.col(f"_a{i}").alias("adopters"))
               for i, c in enumerate(flags)]
    out = g.select("quarter", F.inline(F.array(*entries)))
    return out.withColumn("share", F.when(F.col("known") > 0, F.col("adopters") / F.col("known")))


def referral_summary(spark: SparkSession, root: str) -> DataFrame:
    """Referrals of churned and retained customers, from each customer's latest quarter."""
    df = latest_with_churn(spark, root).withColumn("referrals", F.col("number_of_referrals"))
    return df.groupBy("churned").agg(F.count(F.lit(1)).alias("customers"),
                                     F.count_if(F.col("referrals") > 0).alias("with_referrals"),
                                     F.avg("referrals").alias("mean_referrals"))


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Current services rows per quarter, normalised payment method and paperless billing flag."""
    svc = services_current_by_quarter(spark, root)
    return (svc.groupBy("quarter", rules.normalised_text("payment_method").alias("payment_method"),
                        "paperless_billing").agg(F.count(F.lit(1)).alias("rows")))


def monthly_charge_by_quarter_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer with its monthly charge of Q1..Q4 side by side (a fixed-value pivot)."""
    svc = _quarterly(spark, root)
    wide = svc.groupBy("customer_id").pivot("quarter", QUARTERS).agg(F.max("monthly_charge"))
    return wide.select("customer_id", *[F.col(q).alias(q.lower()) for q in QUARTERS])


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Customers moving from each (quarter, status) to a status in the following quarter."""
    st = status_current_by_quarter(spark, root).where(F.col("quarter").isin(*QUARTERS)).select(
        "customer_id", "quarter", rules.normalised_text("customer_status").alias("status"))
    w = Window.partitionBy("customer_id").orderBy("quarter")
    following = F.concat(F.lit("Q"), (F.substring("quarter", 2, 1).cast("int") + 1).cast("string"))
    pairs = st.select("quarter", "status", following.alias("_want"),
                      F.lead("quarter").over(w).alias("_next"), F.lead("status").over(w).alias("to_status"))
    pairs = pairs.where((F.col("quarter") != "Q4") & (F.col("_next") == F.col("_want")))
    return (pairs.groupBy(F.col("quarter").alias("from_quarter"), F.col("status").alias("from_status"),
                          "to_status").agg(F.count(F.lit(1)).alias("customers")))


def churned_revenue_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter: churned status rows, those with a billed services row, and the monthly revenue lost."""
    st = status_current_by_quarter(spark, root).where(F.col("churn_value") == 1).select("customer_id", "quarter")
    svc = services_current_by_quarter(spark, root).select("customer_id", "quarter", "monthly_charge")
    j = st.join(svc, ["customer_id", "quarter"], "left")
    return j.groupBy("quarter").agg(F.count(F.lit(1)).alias("churned"),
                                    F.count("monthly_charge").alias("matched"),
                                    F.coalesce(F.sum("monthly_charge"), F.lit(0.0)).alias("lost_monthly_revenue"))


def quarter_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose current services quarters skip one between their first and last quarter."""
    svc = _quarterly(spark, root)
    g = svc.groupBy("customer_id").agg(F.min("quarter").alias("first_quarter"),
                                       F.max("quarter").alias("last_quarter"),
                                       F.count(F.lit(1)).alias("_present"))
    span = F.substring("last_quarter", 2, 1).cast("int") - F.substring("first_quarter", 2, 1).cast("int") + 1
    out = g.withColumn("missing", (span - F.col("_present")).cast("int"))
    return out.where(F.col("missing") > 0).select("customer_id", "first_quarter", "last_quarter", "missing")


def monthly_charge_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of monthly charge per normalised contract.

    ``percentile_approx`` with accuracy 10000 keeps each answer within n/10000
    ranks of the exact one, far inside the 1% of n required.
    """
    svc = services_current_by_quarter(spark, root).where(F.col("monthly_charge").isNotNull())
    g = svc.groupBy(rules.normalised_text("contract").alias("contract")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("monthly_charge", [0.25, 0.5, 0.75, 0.9], accuracy).alias("_p"))
    return g.select("contract", "n", *[F.col("_p")[i].alias(name) for i, name in
                                       enumerate(["p25", "p50", "p75", "p90"])])

