"""Bronze load jobs over a landing folder.

``root`` is the folder holding the landing tables; ``target`` is where the
bronze table lives (a fresh folder under the session's shared checkpoint
folder when not given).  Every job returns plain DataFrames; the loads also
return what they committed per batch date, as counted during the write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bronzeline.functions import folder_value
from bronzeline.operators.bronze import bronze_types, services_bronze, table_bronze
from bronzeline.operators.cleaning import check_batch_date, clean_by_spec, select_columns
from bronzeline.operators.profiling import distinct_values, preview_rows
from bronzeline.session import new_dir
from bronzeline.sources.csv import csv_scan_directory, csv_scan_permissive, csv_scan_typed
from bronzeline.sinks.snapshots import path_exists
from bronzeline.sinks.writes import bronze_commit, commit_dates, read_table, replace_dates
from bronzeline.sources.landing import read_raw, services_lines, split_services, with_folder
from bronzeline.specs import (
    BOM,
    CORRUPT,
    DEMOGRAPHICS,
    INGEST_DATE,
    LOCATIONS,
    POPULATION,
    SERVICES,
    SERVICES_HEADER,
    STATUS,
    TableSpec,
)

SERVICES_BRONZE_DDL = SERVICES.bronze_ddl(with_corrupt=True)
QUARANTINE_DDL = "file_path string, folder_value string, line_no int, line string"


@dataclass
class LoadResult:
    table: str
    target: str
    rows_written: dict[str, int] = field(default_factory=dict)
    quarantine: str | None = None


@dataclass
class FolderPlan:
    """The batch dates of a services landing: the loadable ones, and whether others exist."""
    valid_dates: list[str]
    has_invalid: bool


def plan_folders(lines: DataFrame) -> FolderPlan:
    """Validate every folder date before anything is written.

    Works on the distinct file paths only (one small aggregate), and brings to
    the driver one row per date folder.
    """
    folders = with_folder(lines.select("file_path").distinct()).select(INGEST_DATE, "date_valid").distinct().collect()
    return FolderPlan(sorted(r[0] for r in folders if r["date_valid"]), any(not r["date_valid"] for r in folders))


def failing_headers(lines: DataFrame) -> None:
    """Raise when any file's line 1 (byte-order mark dropped) is not the expected header."""
    header = F.regexp_replace(F.col("line"), f"^{BOM}", "")
    files = lines.groupBy("file_path").agg(F.max(F.when(F.col("line_no") == 1, header)).alias("h"))
    bad = files.where(~F.coalesce(F.col("h") == F.lit(SERVICES_HEADER), F.lit(False))).limit(5).collect()
    if bad:
        raise ValueError(f"strict header check failed for {[r['file_path'] for r in bad]}")


def invalid_date_lines(lines: DataFrame) -> DataFrame:
    """Every line (header included) of files whose folder value is not a real date."""
    return (with_folder(lines).where(~F.col("date_valid"))
            .select("file_path", F.col(INGEST_DATE).alias("folder_value"), "line_no", "line"))


def quarantine_invalid_dates(spark: SparkSession, lines: DataFrame, target: str) -> None:
    """Append the lines of invalid folders to the quarantine table, each file once."""
    found = invalid_date_lines(lines)
    if path_exists(spark, target):
        known = read_table(spark, target, QUARANTINE_DDL).select("file_path").distinct()
        found = found.join(known, "file_path", "left_anti")
    found.write.mode("append").parquet(target)


def load_services(spark: SparkSession, root: str, target: str | None = None,
                  quarantine: str | None = None, dates: list[str] | None = None,
                  mode: str = "append", strict_header: bool = False) -> LoadResult:
    """Load delivered services files into bronze services, one folder per batch date.

    Folder dates are validated first; lines of invalid folders go to the
    quarantine table, once, and nothing of them reaches bronze.  Lines are split by
    position, cleaned, renamed and stamped with their folder date; malformed
    lines are kept with their raw text in ``_corrupt``.  ``dates`` restricts
    the load to those batch dates, which must be real dates, and leaves the quarantine alone;
    ``mode="overwrite"`` replaces exactly the loaded dates instead of appending.
    With ``strict_header`` the load fails before writing when a file of the
    loaded dates has another header than the expected 29 names.  A landing without
    loadable files gives an empty table.
    """
    target = target or f"{new_dir(spark, 'bronze')}/services"
    load = None if dates is None else sorted({check_batch_date(d) for d in dates})
    lines = services_lines(spark, root)
    result = LoadResult("services", target)
    if load is None:
        plan = plan_folders(lines)
        load = plan.valid_dates
        if plan.has_invalid:
            result.quarantine = quarantine or f"{target}_invalid_dates"
            quarantine_invalid_dates(spark, lines, result.quarantine)
    loaded = lines.where(folder_value("file_path").isin(load))
    if strict_header:
        failing_headers(loaded)
    bronze = services_bronze(split_services(loaded))
    write = replace_dates if mode == "overwrite" else commit_dates
    result.rows_written = write(bronze, target, load)
    return result


def bronze_from_csv(spark: SparkSession, path: str, table: TableSpec, ingest_date: str,
                    keep_corrupt: bool = False, sep: str = ";") -> DataFrame:
    """One delivered batch of delimited files to bronze rows: the daily job for one table.

    Fields are read as text by position, so nothing is lost to a declared
    type; they are then cleaned by the table's rules, renamed by the spec and
    stamped with the batch date, which must be a real date.  With
    ``keep_corrupt`` the raw line of a row with a wrong field count is kept in
    ``_corrupt``.
    """
    check_batch_date(ingest_date)
    text = StructType([StructField(c.bronze, StringType()) for c in table.columns])
    df = csv_scan_permissive(spark, path, text, sep=sep) if keep_corrupt else \
        csv_scan_typed(spark, path, text, sep=sep)
    keep = (CORRUPT,) if keep_corrupt else ()
    return clean_by_spec(df.withColumn(INGEST_DATE, F.lit(ingest_date)), table, keep=keep)


def bronze_services(spark: SparkSession, path: str, ingest_date: str, keep_corrupt: bool = False) -> DataFrame:
    return bronze_from_csv(spark, path, SERVICES, ingest_date, keep_corrupt)


def bronze_status(spark: SparkSession, path: str, ingest_date: str, keep_corrupt: bool = False) -> DataFrame:
    return bronze_from_csv(spark, path, STATUS, ingest_date, keep_corrupt)


def bronze_demographics(spark: SparkSession, path: str, ingest_date: str, keep_corrupt: bool = False) -> DataFrame:
    return bronze_from_csv(spark, path, DEMOGRAPHICS, ingest_date, keep_corrupt)


def bronze_location(spark: SparkSession, path: str, ingest_date: str, keep_corrupt: bool = False) -> DataFrame:
    return bronze_from_csv(spark, path, LOCATIONS, ingest_date, keep_corrupt)


def bronze_population(spark: SparkSession, path: str, ingest_date: str, keep_corrupt: bool = False) -> DataFrame:
    return bronze_from_csv(spark, path, POPULATION, ingest_date, keep_corrupt)


def read_services_bronze(spark: SparkSession, target: str) -> DataFrame:
    return read_table(spark, target, SERVICES_BRONZE_DDL)


def load_table(spark: SparkSession, root: str, table: TableSpec, target: str | None = None) -> LoadResult:
    """Load one pre-split raw dataset into its bronze table, appended by ingest date."""
    target = target or f"{new_dir(spark, 'bronze')}/{table.name}"
    raw = read_raw(spark, root, table)
    dates = sorted(r[0] for r in raw.select(INGEST_DATE).distinct().collect())
    counts = commit_dates(table_bronze(raw, table), target, dates)
    return LoadResult(table.name, target, counts)


def read_bronze(spark: SparkSession, table: TableSpec, target: str) -> DataFrame:
    return read_table(spark, target, table.bronze_ddl(with_corrupt=table is SERVICES))


def profile_batch(bronze: DataFrame, profile: tuple[str, ...] = ("contract", "internet_type"), n: int = 10) -> tuple[DataFrame, DataFrame]:
    """Profile services bronze rows without writing them.

    Returns (preview of ``n`` rows, report).  The report has rows (section,
    name, value): the row count, one schema row per bronze column and the
    distinct values of each profiled column (NULL as one value).  The count and
    the distinct values come from one grouped aggregate over the batch.
    """
    spark = bronze.sparkSession
    grouped = bronze.groupBy(*profile).agg(F.count(F.lit(1)).alias("_n"))
    count = grouped.agg(F.lit("count").alias("section"), F.lit("rows").alias("name"),
                        F.coalesce(F.sum("_n"), F.lit(0)).cast("string").alias("value"))
    schema_rows = spark.createDataFrame([("schema", c, t) for c, t in bronze_types(SERVICES)],
                                        "section string, name string, value string")
    parts = [count, schema_rows]
    for c in profile:
        parts.append(distinct_values(grouped, c).select(F.lit("distinct").alias("section"),
                                                        F.lit(c).alias("name"),
                                                        F.col(c).cast("string").alias("value")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return preview_rows(select_columns(bronze, [*SERVICES.bronze_names, INGEST_DATE]), n), report


def dry_run(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The profile of all delivered services files, as :func:`profile_batch` returns it."""
    return profile_batch(services_bronze(split_services(services_lines(spark, root))))


def daily_services_job(spark: SparkSession, path: str, ingest_date: str, commit: bool = False, target: str | None = None) -> DataFrame:
    """Clean one services export (semicolon-separated files with a header) for one batch date.

    With ``commit`` the batch is appended to the bronze table at ``target``, and the report has the rows in the files,
    the rows written, the target and the date.  Without it nothing is written: ten rows are printed, and the report is that of
    :func:`profile_batch`.  A date that isn't real fails before anything is read or written.  Committing an export twice doubles its rows.
    """
    batch = bronze_services(spark, path, ingest_date, keep_corrupt=True)
    delivered = csv_scan_directory(spark, path, sep=";").count()
    if commit:
        return (bronze_commit(batch, target or f"{new_dir(spark, 'bronze')}/services", ingest_date)
                .select(F.lit(delivered).alias("rows_delivered"), "*"))
    preview, report = profile_batch(batch)
    preview.show(truncate=False)
    delivered_row = spark.createDataFrame([("count", "delivered", str(delivered))], report.schema)
    return report.unionByName(delivered_row)
