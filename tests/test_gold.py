"""Gold jobs on a few made-up customers, with results worked out by hand, and the segments' quality."""

from __future__ import annotations

import numpy as np
import pytest

from bronzeline.plans import gold
from bronzeline.plans.current import latest_services
from bronzeline.session import new_dir
from bronzeline.specs import LOCATIONS, SERVICES, SERVICES_HEADER, STATUS


@pytest.fixture(scope="module")
def landing(spark) -> str:
    """Made-up deliveries of four customers; the charge of ``a`` is corrected in March."""
    root = new_dir(spark, "gold-landing")
    deliveries = [
        ("2024-01-10", {"customer_id": "a", "tenure_in_months": "3", "monthly_charge": "10,5", "contract": " One Year", "streaming_tv": "Yes"}),
        ("2024-01-10", {"customer_id": "b", "tenure_in_months": "5", "monthly_charge": "20", "contract": "one year", "online_backup": "y"}),
        ("2024-03-02", {"customer_id": "a", "tenure_in_months": "3", "monthly_charge": "11,5", "contract": "One Year", "streaming_tv": "Yes"}),
        ("2024-03-02", {"customer_id": "c", "tenure_in_months": "5", "contract": "One Year", "streaming_tv": "1", "online_backup": "1"}),
        ("2024-03-02", {"customer_id": "d", "tenure_in_months": "0", "monthly_charge": "1"}),
    ]
    lines = []
    for date in sorted({d for d, _ in deliveries}):
        path = f"raw/telco/services/ingest_date={date}/a.csv"
        rows = [";".join({"quarter": "Q1", **r}.get(c, "") for c in SERVICES.bronze_names) for d, r in deliveries if d == date]
        lines += [(path, i + 1, line) for i, line in enumerate([SERVICES_HEADER, *rows])]
    spark.createDataFrame(lines, "file_path string, line_no int, line string").write.parquet(f"{root}/services_raw_lines.parquet")
    for table, rows in ((STATUS, [{"customer_id": "a", "quarter": "Q1", "churn_value": "1"}]),
                        (LOCATIONS, [{"customer_id": "a", "state": "Ohio "}, {"customer_id": "b", "state": "ohio"}])):
        columns = [*table.bronze_names, "ingest_date"]
        spark.createDataFrame([tuple({"ingest_date": "2024-01-01", **r}.get(c) for c in columns) for r in rows],
                              ", ".join(f"{c} string" for c in columns)).write.parquet(f"{root}/{table.landing}.parquet")
    return root


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_latest_services_take_one_aggregate(spark):
    rows = [("2024-01-10", "a", "Q1", "1"), ("2024-03-02", " a", "Q1", "2"), ("2024-01-10", "a", "q2 ", "3"), ("2024-01-09", "a", "Q2", "4"),
            ("2024-01-10", "b", "", "5"), ("2024-01-10", "", "Q4", "6")]
    values = [{"customer_id": c, "quarter": q, "monthly_charge": m} for _, c, q, m in rows]
    lines = [(f"raw/ingest_date={r[0]}/a.csv", i + 2, ";".join(v.get(c, "") for c in SERVICES.bronze_names))
             for i, (r, v) in enumerate(zip(rows, values))]
    latest = latest_services(spark.createDataFrame(lines, "file_path string, line_no int, line string"))
    assert _rows(latest.select("customer_id", "quarter", "monthly_charge", "ingest_date")) == {
        ("a", "Q2", 3.0, "2024-01-10"), ("b", None, 5.0, "2024-01-10")}
    assert latest._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_cube_has_all_subtotals(spark, landing):
    rows = _rows(gold.gold_churn_cube(spark, landing))
    assert ("", None, None, None, None, 4, 1, 0.25, 32.5) in rows
    assert ("state", None, None, None, "ohio", 2, 1, 0.5, 31.5) in rows
    assert ("contract,state", None, "one year", None, None, 1, 0, 0.0, 0.0) in rows
    assert len({r[0] for r in rows}) == 16


def test_customers_are_repeated_only_for_contract_and_internet_type(spark):
    rows = [("a", "Q1", "x", "dsl", "s", 1, 10.0), ("a", "Q2", "x", "cable", "s", 0, 5.0), ("b", None, None, "dsl", None, None, None)]
    cube = gold.churn_cube(spark.createDataFrame(
        rows, "customer_id string, quarter string, contract string, internet_type string, state string, churn_value int, monthly_charge double"))
    got = {tuple(r)[:5]: tuple(r)[5:] for r in cube.collect()}
    assert got["", None, None, None, None] == (2, 1, 0.5, 15.0)
    assert got["contract", None, "x", None, None] == (1, 1, 1.0, 15.0)
    assert got["internet_type", None, None, "dsl", None] == (2, 1, 0.5, 10.0)
    assert got["quarter,state", "Q2", None, None, "s"] == (1, 0, 0.0, 5.0)
    assert len({k[0] for k in got}) == 16
    expand = next(line for line in cube._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line)
    assert expand.count("], [") == 5


def test_survival_counts_current_customers_while_observed(spark, landing):
    rows = sorted(tuple(r) for r in gold.churn_survival_curve(spark, landing).collect())
    assert [r[:5] for r in rows] == [("one year", 3, 3, 1, 0), ("one year", 5, 2, 0, 2)]
    assert [r[5] for r in rows] == pytest.approx([2 / 3, 2 / 3])


def test_bundles_of_exactly_the_least_share_are_listed(spark, landing):
    assert _rows(gold.addon_bundles(spark, landing, min_share=0.25)) == {
        ("online_backup", 1, 2, 0.5, 1.0, 0, 0.0), ("streaming_tv", 1, 2, 0.5, 1.0, 1, 0.5),
        ("online_backup,streaming_tv", 2, 1, 0.25, 1.0, 0, 0.0)}
    assert len(_rows(gold.addon_bundles(spark, landing, min_share=0.3))) == 2


def test_months_without_deliveries_keep_what_was_known(spark, landing):
    assert _rows(gold.revenue_restatements(spark, landing)) == {
        ("2024-01-31", "Q1", 2, 30.5, 2, 0), ("2024-02-29", "Q1", 2, 30.5, 0, 0), ("2024-03-31", "Q1", 4, 32.5, 2, 1)}


def test_segments_are_compact(spark, small):
    rows = gold.customer_segments(spark, small).toPandas()
    x = rows[gold.FEATURES].astype(float)
    x = ((x - x.mean()) / x.std()).fillna(0).to_numpy()
    segments = sorted(rows["segment"].unique())
    means = np.stack([x[rows["segment"] == s].mean(axis=0) for s in segments])
    distances = ((x[:, None] - means) ** 2).sum(axis=2)
    own = distances[np.arange(len(x)), rows["segment"]]
    assert segments == [0, 1, 2, 3, 4] and rows["customer_id"].is_unique
    assert (own <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert own.sum() <= 0.55 * ((x - x.mean(axis=0)) ** 2).sum()
