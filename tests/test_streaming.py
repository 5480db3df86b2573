"""Streams over small landing folders the tests fill in waves: restarts neither repeat nor lose a file."""

from __future__ import annotations

from pyspark.sql import DataFrameReader
from bronzeline.session import new_dir
from bronzeline.sinks.merge import read_keyed, upsert_by_key
from bronzeline.sinks.snapshots import path_exists, read_latest
from bronzeline.specs import SERVICES_HEADER
from bronzeline.streaming import services as svc
from bronzeline.streaming import status as st

GOOD = ("8920-UYROS;1;Q1;No;0;29;Bundle 4;y;39,87;TRUE;Yes;Cable;29,9;Yes;Yes;No;No; no;No;YES;no;"
        "Month-to-Month;no;Direct Debit;71,59;2076,56;0,00;0,00;2528,38")
SHORT = ";".join(GOOD.split(";")[:28])


def _file(date: str, name: str, rows: list[str]) -> list[tuple[str, int, str]]:
    path = f"raw/telco/services/ingest_date={date}/{name}"
    return [(path, i + 1, line) for i, line in enumerate([SERVICES_HEADER] + rows)]


def _land(spark, landing: str, lines: list[tuple[str, int, str]]) -> None:
    spark.createDataFrame(lines, svc.LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_status_stream_keeps_the_newest_delivery_in_any_order(spark):
    root = new_dir(spark, "status-stream-test")
    landing, table, cp = f"{root}/landing", f"{root}/current", f"{root}/_cp"
    cols = st.RAW_COLUMNS

    def row(cid, q, score, date):
        values = {c: None for c in cols}
        values.update(customer_id=cid, count="1", quarter=q, satisfaction_score=score, churn_value="0",
                      churn_label="No", ingest_date=date)
        return tuple(values[c] for c in cols)

    waves = [[row("C1 ", "q1", "5", "2024-05-01")], [row("C1", "Q1", "2", "2024-04-01")],
             [row("C2", "Q2", "3", "2024-04-01"), row("C1", "Q1 ", "4", "2024-05-01")]]
    for wave in waves:
        spark.createDataFrame(wave, st.RAW_SCHEMA).write.mode("append").parquet(landing)
        svc.run_to_end(st.status_upsert_stream(spark, landing, table, cp))
    got = {(r.customer_id, r.quarter): (r.satisfaction_score, r.ingest_date)
           for r in st.read_current_status(spark, table).collect()}
    # Same date twice for C1/Q1: the greater raw fields win ("C1 " sorts after "C1").
    assert got == {("C1", "Q1"): (5, "2024-05-01"), ("C2", "Q2"): (3, "2024-04-01")}


def test_stored_status_holds_each_raw_field_once_and_no_cleaned_copy(spark):
    root = new_dir(spark, "status-stored-test")
    row = tuple("2024-05-01" if c == "ingest_date" else "1" for c in st.RAW_COLUMNS)
    spark.createDataFrame([row], st.RAW_SCHEMA).write.parquet(f"{root}/landing")
    svc.run_to_end(st.status_upsert_stream(spark, f"{root}/landing", f"{root}/current", f"{root}/_cp"))
    stored = spark.read.parquet(f"{root}/current/data-*")
    assert set(stored.columns) - {"_bucket"} == {"customer_id", "quarter", "ingest_date", "_raw"}
    assert st.read_current_status(spark, f"{root}/current").first().churn_value == 1


def test_current_services_count_each_batch_once_without_stream_state(spark):
    root = new_dir(spark, "current-test")
    paths = svc.paths_under(f"{root}/landing", root)
    old, short = GOOD.replace("Month-to-Month", "One Year"), GOOD.replace("8920-UYROS", "")
    _land(spark, paths.landing, _file("2024-04-02", "a.csv", [GOOD, GOOD, SHORT]))
    svc.run_to_end(svc.keep_current(spark, paths))
    _land(spark, paths.landing, _file("2024-04-01", "late.csv", [old, short]))
    svc.run_to_end(svc.keep_current(spark, paths))
    got = [(r.customer_id, r.contract, r.ingest_date, r.file_path[-5:], r.records) for r in svc.read_current(spark, paths).collect()]
    assert got == [("8920-UYROS", "Month-to-Month", "2024-04-02", "a.csv", 3)]
    assert not path_exists(spark, f"{paths.checkpoints}/current/state")


def test_a_replayed_batch_adds_nothing(spark):
    table = new_dir(spark, "replayed-test")
    rows = spark.createDataFrame([("a", 1, 2)], "k string, v int, n long")
    for batch in (0, 1, 1, 0):
        upsert_by_key(spark, table, rows, ["k"], ["v"], ["k", "v", "n"], reduced=True, summed="n", batch=batch)
    assert [tuple(r) for r in read_keyed(spark, table, ["k", "v", "n"]).collect()] == [("a", 1, 4)]


def test_an_upsert_never_reads_back_what_it_has_just_written(spark, monkeypatch):
    table, read, parquet = new_dir(spark, "read-back-test"), [], DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *paths, **o: read.extend(paths) or parquet(self, *paths, **o))
    columns = "k string, v int"
    for rows in ([], [("a", 1), (None, 2), ("", 3)], [(None, 1), ("", 4), ("a", 1)], []):
        upsert_by_key(spark, table, spark.createDataFrame(rows, columns), ["k"], ["v"], ["k", "v"])
        assert not [p for p in read if p.rpartition("/")[2].startswith("data-")]
    assert {tuple(r) for r in read_keyed(spark, table, ["k", "v"]).collect()} == {("a", 1), (None, 2), ("", 4)}
