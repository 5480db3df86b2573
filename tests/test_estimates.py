"""Approximate and learned jobs, checked against exact counts, exact ranks and held-out accuracy."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from bronzeline.plans import model
from bronzeline.plans.analytics import monthly_charge_quantiles
from bronzeline.plans.current import services_current_by_quarter
from bronzeline.plans.landing import approx_distinct_customers_by_date, landing_records
from bronzeline.plans.model import churn_model_scores, held_out_auc
from bronzeline.plans.profiles import approx_column_profile, bronze_column_profile
from bronzeline.functions import rules


def test_approx_distinct_customers_within_five_percent(spark, medium):
    approx = {r["ingest_date"]: r for r in approx_distinct_customers_by_date(spark, medium).collect()}
    rec = landing_records(spark, medium).where(F.col("date_valid"))
    ids = rec.select("ingest_date", F.trim("customer_id").alias("id")).where(rules.non_empty_id("id"))
    exact = {r[0]: (r[1], r[2]) for r in ids.groupBy("ingest_date")
             .agg(F.count(F.lit(1)), F.count_distinct("id")).collect()}
    assert set(approx) == set(exact)
    for d, (rows, distinct) in exact.items():
        assert approx[d]["exact_rows"] == rows
        assert abs(approx[d]["approx_customers"] - distinct) <= 0.05 * distinct


def test_approx_column_profile_within_five_percent(spark, medium):
    exact = {(r[0], r[1]): r for r in bronze_column_profile(spark, medium).collect()}
    approx = {(r[0], r[1]): r for r in approx_column_profile(spark, medium).collect()}
    assert set(exact) == set(approx)
    for key, e in exact.items():
        a = approx[key]
        assert (a["rows"], a["nulls"]) == (e["rows"], e["nulls"])
        if e["distinct_values"] == 0:
            assert a["approx_distinct"] == 0
        else:
            assert abs(a["approx_distinct"] - e["distinct_values"]) <= 0.05 * e["distinct_values"]


def test_quantiles_within_one_percent_of_rank(spark, medium):
    got = {r["contract"]: r for r in monthly_charge_quantiles(spark, medium).collect()}
    svc = services_current_by_quarter(spark, medium).where(F.col("monthly_charge").isNotNull())
    groups = {}
    for r in svc.select(rules.normalised_text("contract").alias("c"), "monthly_charge").collect():
        groups.setdefault(r[0], []).append(r[1])
    assert set(groups) == set(got)
    for c, values in groups.items():
        values.sort()
        n = len(values)
        assert got[c]["n"] == n
        for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            want = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[c][col]]
            assert ranks and min(abs(r - want) for r in ranks) <= 0.01 * n


def test_churn_model_scores_every_customer_and_ranks_held_out_ones(spark, medium):
    scores = churn_model_scores(spark, medium)
    rows = scores.collect()
    assert len(rows) == len({r["customer_id"] for r in rows})
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)
    assert all(r["in_test"] == (r["customer_id"][-1:] in "ABCDE" and r["customer_id"] != "") for r in rows
               if r["customer_id"] == r["customer_id"].strip())
    assert held_out_auc(scores) >= 0.72


def test_churn_model_learns_from_all_other_customers_in_few_tasks(spark):
    tasks = spark.sparkContext.defaultParallelism
    features = spark.range(0, 300, 1, 20 * tasks).select(
        (F.col("id") % 3 == 0).alias("in_test"), (F.col("id") % 2 == 0).alias("churned"),
        *[F.lit("a").alias(c) for c in model.CATEGORICAL], *[F.col("id").alias(c) for c in model.NUMERIC])
    training = model.training_rows(model._prepare(features))
    assert training.rdd.getNumPartitions() <= tasks
    assert sorted(r["age_d"] for r in training.collect()) == [n for n in range(300) if n % 3]
