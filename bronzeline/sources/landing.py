"""The landing tables and the split of raw services lines into records.

A landing folder holds one Parquet table per raw dataset:
``services_raw_lines`` keeps every text line of every delivered services file
(``file_path``, ``line_no``, ``line``), and the other four datasets arrive
already split into text columns with their ``ingest_date``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeline.functions import csv_field_count, folder_value, is_calendar_date
from bronzeline.specs import INGEST_DATE, SERVICES, SERVICES_FIELDS, TableSpec

# Options of the services line format: ';' separated, '"' quotes a field, an empty field is NULL.
SERVICES_CSV_OPTIONS = {"sep": ";", "quote": '"', "mode": "PERMISSIVE"}

LINE_COLUMNS = ("file_path", "line_no", "line")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landing table of ``root`` by name."""
    return spark.read.parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str, table: TableSpec) -> DataFrame:
    """A pre-split raw dataset: every column text, plus ``ingest_date``."""
    return read_landing(spark, root, table.landing)


def services_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every delivered services file, header lines included."""
    return read_landing(spark, root, SERVICES.landing).select(*LINE_COLUMNS)


def with_folder(lines: DataFrame) -> DataFrame:
    """Add the batch date folder value and whether it is a real calendar date."""
    return (lines.withColumn(INGEST_DATE, folder_value("file_path"))
            .withColumn("date_valid", is_calendar_date(INGEST_DATE)))


def services_fields(sep: str = ";") -> Column:
    """The 29 expected text fields of a ``line``, bound by position."""
    return F.from_csv(F.col("line"), SERVICES.text_ddl(), dict(SERVICES_CSV_OPTIONS, sep=sep))


def split_services(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Split services data lines (line_no > 1) into the 29 expected text fields.

    Fields bind by position: missing ones are NULL and surplus ones dropped.
    ``field_count`` counts the line's own fields, a quoted separator not
    splitting.  Lineage (``file_path``, ``line_no``, ``line``) and the folder
    date are kept so later steps can quarantine, break ties and reconcile.
    """
    data = with_folder(lines.where(F.col("line_no") > 1))
    return data.select(
        *LINE_COLUMNS, INGEST_DATE, "date_valid",
        csv_field_count("line", sep).alias("field_count"),
        services_fields(sep).alias("f"),
    ).select(*LINE_COLUMNS, INGEST_DATE, "date_valid", "field_count", "f.*")


def well_formed(records: DataFrame) -> DataFrame:
    """Records with exactly the expected number of fields."""
    return records.where(F.col("field_count") == SERVICES_FIELDS)
