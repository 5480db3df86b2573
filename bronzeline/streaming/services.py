"""Continuous ingestion of services files as they land.

The landing folder receives Parquet files of raw lines (``file_path``,
``line_no``, ``line``), each holding whole delivered files.  Every stream here
keeps its progress in its own checkpoint folder, so a stopped stream restarts
where it left off without reading a file twice or skipping one:

* bronze rows go to a date-partitioned file sink, whose commit log makes each
  micro-batch appear exactly once;
* lines of invalid date folders and malformed lines go to quarantine sinks;
* the current services table is kept up to date, whatever order files arrive in;
* running line counts per batch date live in the stream's state store and are
  published as a table snapshot per micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bronzeline.functions import rules
from bronzeline.operators.bronze import LINEAGE, services_bronze
from bronzeline.plans.bronze import invalid_date_lines
from bronzeline.plans.current import cleaned_services, newest_services_lines
from bronzeline.sinks.merge import read_keyed, upsert_by_key
from bronzeline.sinks.snapshots import write_snapshot
from bronzeline.sources.landing import split_services, with_folder
from bronzeline.specs import INGEST_DATE, SERVICES_FIELDS

LINES_SCHEMA = "file_path string, line_no int, line string"


@dataclass
class StreamPaths:
    """Where one continuous services ingestion keeps its tables and checkpoints."""
    landing: str
    bronze: str
    quarantine: str
    corrupt: str
    counts: str
    current: str
    checkpoints: str


def paths_under(landing: str, root: str) -> StreamPaths:
    root = root.rstrip("/")
    return StreamPaths(landing, f"{root}/bronze_services", f"{root}/services_invalid_dates",
                       f"{root}/services_corrupt_lines", f"{root}/services_lines_per_date",
                       f"{root}/services_current", f"{root}/_checkpoints")


def read_lines_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw services lines as a stream of arriving files."""
    reader = spark.readStream.schema(LINES_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing)


def _start(df: DataFrame, checkpoint: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")


def services_to_bronze(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> list[StreamingQuery]:
    """Start the bronze and invalid-date quarantine streams of arriving services files.

    Bronze rows follow the batch load's rules exactly (same split, cleaning,
    ``_corrupt`` marker and valid-date filter); each micro-batch is appended to
    the bronze table partitioned by ingest_date.
    """
    lines = read_lines_stream(spark, paths.landing, max_files_per_trigger)
    bronze = services_bronze(split_services(lines))
    q_bronze = (_start(bronze, f"{paths.checkpoints}/bronze", available_now)
                .format("parquet").partitionBy(INGEST_DATE).outputMode("append").start(paths.bronze))
    q_invalid = (_start(invalid_date_lines(lines), f"{paths.checkpoints}/invalid_dates", available_now)
                 .format("parquet").outputMode("append").start(paths.quarantine))
    return [q_bronze, q_invalid]


def corrupt_lines_stream(lines: DataFrame) -> DataFrame:
    """Data lines whose field count is not 29, with their count."""
    data = lines.where(F.col("line_no") > 1)
    return (data.withColumn("field_count", rules.csv_field_count("line"))
            .where(F.col("field_count") != SERVICES_FIELDS)
            .select("file_path", "line_no", "line", "field_count"))


def quarantine_corrupt(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Route malformed services lines of arriving files to the quarantine table."""
    lines = read_lines_stream(spark, paths.landing, max_files_per_trigger)
    return (_start(corrupt_lines_stream(lines), f"{paths.checkpoints}/corrupt", available_now)
            .format("parquet").outputMode("append").start(paths.corrupt))


def count_lines_per_date(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Keep a running count of arrived data lines per folder date (valid or not).

    The counts are a streaming aggregation whose state lives in the checkpoint;
    each micro-batch publishes the complete counts as the snapshot numbered by
    its batch id, so a replayed batch rewrites the same snapshot.
    """
    lines = read_lines_stream(spark, paths.landing, max_files_per_trigger)
    counts = (with_folder(lines.where(F.col("line_no") > 1)).groupBy(INGEST_DATE)
              .agg(F.count(F.lit(1)).alias("lines")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch.select(INGEST_DATE, "lines"), paths.counts, version=batch_id)

    return (_start(counts, f"{paths.checkpoints}/counts", available_now)
            .outputMode("complete").foreachBatch(publish).start())


KEYS = ["customer_id", "quarter"]
NEWEST = [INGEST_DATE, *LINEAGE]


def keep_current(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Keep one row per customer and quarter: the newest record, its file, and how many valid ``records`` arrived.

    Each micro-batch is reduced to one line for each key and merged into the stored table by the rule that chose it; the counts
    add up.  So a late or repeated file or another order of arrival never leaves an older row in place.  The table remembers
    the batches that it holds, so a replayed one adds nothing: it belongs to its checkpoint, and both are begun anew together.
    """
    lines = read_lines_stream(spark, paths.landing, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = newest_services_lines(batch, counted="records")
        upsert_by_key(spark, paths.current, newest, KEYS, NEWEST, [*KEYS, *NEWEST, "line", "records"], reduced=True,
                      summed="records", batch=batch_id)

    return _start(lines, f"{paths.checkpoints}/current", available_now).foreachBatch(merge).start()


def read_current(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The stored lines in the services columns, with ``file_path`` and ``records``."""
    stored = read_keyed(spark, paths.current, [*KEYS, *NEWEST, "line", "records"])
    return cleaned_services(stored, keep=("file_path", "records"))


def run_to_end(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for available-now queries to finish, raising the first failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
