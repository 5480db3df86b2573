"""Physical plans: cleaning stays one JVM projection, filters and columns reach the scan, hot keys combine map-side."""

from __future__ import annotations

from pyspark.sql import functions as F

from bronzeline.operators.bronze import services_bronze_from_lines
from bronzeline.plans.analytics import charges_consistency
from bronzeline.plans.bronze import load_services, read_services_bronze
from bronzeline.plans.current import current_services, services_current_by_quarter
from bronzeline.plans.landing import landing_file_inventory
from bronzeline.sources.landing import read_landing, services_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_services_cleaning_has_no_python_and_no_shuffle(spark, small):
    lines = read_landing(spark, small, "services_raw_lines")
    plan = _plan(services_bronze_from_lines(lines))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Exchange" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(landing_file_inventory(spark, small))
    assert "ReadSchema: struct<file_path:string,line_no:int,line:string>" in plan
    plan = _plan(read_landing(spark, small, "services_raw_lines").select("file_path").distinct())
    assert "ReadSchema: struct<file_path:string>" in plan


def test_dated_read_prunes_partitions(spark, small):
    target = load_services(spark, small).target
    df = read_services_bronze(spark, target).where(F.col("ingest_date").between("2024-07-01", "2024-09-30"))
    plan = _plan(df)
    assert "PartitionFilters" in plan and "2024-07-01" in plan


def test_services_lines_are_read_without_a_shuffle(spark, small):
    assert "Exchange" not in _plan(services_lines(spark, small))


def test_current_rows_combine_before_the_shuffle(spark, small):
    plan = _plan(services_current_by_quarter(spark, small))
    assert "partial_max" in plan


def test_charges_are_compared_without_parsing_a_line_again(spark, small):
    plan = charges_consistency(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv(") == 1


def test_current_rows_of_a_few_fields_equal_the_whole_rows(spark):
    def line(customer, quarter, total, fields=29):
        return ";".join([customer, "1", quarter, "No", "0", "2 9", *[""] * 18, "71,59", total, "", "", ""][:fields])

    delivered = [("2024-04-01", line("a ", "q1", "2076,56")), ("2024-04-02", line("a", " Q1", "x")), ("2024-04-02", line("a", " Q1", "x")),
                 ("2024-04-01", line("b", "", "1,5")), ("2024-04-01", line("", "Q1", "1")), ("2024-13-01", line("a", "Q1", "7")),
                 ("2024-04-03", line("a", "Q1", "8", fields=28)), ("2024-04-01", line('"c;d"', "Q2", "")), ("2024-04-01", None), ("2024-04-01", "")]
    lines = spark.createDataFrame([(f"raw/ingest_date={d}/f.csv", i // 2 + 2, text) for i, (d, text) in enumerate(delivered)],
                                  "file_path string, line_no int, line string")
    fields = ["tenure_in_months", "total_charges"]
    columns = ["customer_id", "quarter", *fields, "ingest_date"]
    for some in (lines, lines.limit(0)):
        few = current_services(some, fields=fields)
        assert sorted(few.columns) == sorted(columns)
        assert sorted(few.select(columns).collect(), key=str) == sorted(current_services(some).select(columns).collect(), key=str)
    assert {tuple(r) for r in current_services(lines, fields=fields).select(columns).collect()} == {
        ("a", "Q1", 29, None, "2024-04-02"), ("b", None, 29, 1.5, "2024-04-01"), ("c;d", "Q2", 29, None, "2024-04-01")}
