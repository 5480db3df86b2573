"""Keep the current status table up to date while status rows stream in.

Each micro-batch is reduced to the winner of each (trimmed customer id, trimmed
upper-cased quarter), the greatest (ingest_date, raw fields), then merged
into the stored table with :func:`bronzeline.plans.current.upsert_raw`, which judges
stored and new rows by the same rule.  So the arrival order never matters,
re-applying a batch changes nothing, and the stream keeps no state of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bronzeline.plans.current import keyed_raw, read_upserted, status_keys, upsert_raw
from bronzeline.specs import INGEST_DATE, STATUS

RAW_COLUMNS = STATUS.bronze_names + [INGEST_DATE]
KEYS = ["customer_id", "quarter"]
RAW_SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS)


def status_upsert_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge arriving status rows into the current status table, newest delivery winning."""
    reader = spark.readStream.schema(RAW_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = keyed_raw(reader.load(landing), STATUS, status_keys())

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_raw(spark, table, batch, KEYS)

    w = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_current_status(spark: SparkSession, table: str) -> DataFrame:
    """The stored current status table in its bronze columns."""
    return read_upserted(spark, table, STATUS, KEYS)
