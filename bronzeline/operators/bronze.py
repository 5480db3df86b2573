"""Bronze transforms of the five telecom tables (no writes here).

``services_bronze`` turns split services records into typed bronze rows;
``table_bronze`` does the same for a pre-split raw dataset.  Both are single
projections over their input: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeline.operators.cleaning import clean_by_spec, corrupt_marker
from bronzeline.sources.landing import split_services
from bronzeline.specs import CORRUPT, INGEST_DATE, SERVICES, SERVICES_FIELDS, TableSpec

# Lineage columns kept next to services bronze rows until the write.
LINEAGE = ("file_path", "line_no")


def services_bronze(records: DataFrame, lineage: bool = False) -> DataFrame:
    """Bronze services rows of records with a valid folder date.

    Columns: the 29 typed services columns, ``ingest_date`` and ``_corrupt``
    (the raw line when it does not have exactly 29 fields); with ``lineage``
    also ``file_path`` and ``line_no`` of the source line.
    """
    valid = records.where(F.col("date_valid")).withColumn(CORRUPT, corrupt_marker(SERVICES_FIELDS))
    keep = (CORRUPT,) + (LINEAGE if lineage else ())
    return clean_by_spec(valid, SERVICES, keep=keep)


def services_bronze_from_lines(lines: DataFrame, lineage: bool = False) -> DataFrame:
    """Split raw services lines and clean them to bronze in one plan."""
    return services_bronze(split_services(lines), lineage=lineage)


def table_bronze(raw: DataFrame, table: TableSpec) -> DataFrame:
    """Bronze rows of a pre-split raw dataset: every row kept, cleaned by the table's rules."""
    return clean_by_spec(raw, table)


def bronze_types(table: TableSpec, with_corrupt: bool = False) -> list[tuple[str, str]]:
    """(column, type) of a bronze table in order, the type named string, int, double or boolean."""
    cols = [(c.bronze, c.bronze_type) for c in table.columns] + [(INGEST_DATE, "string")]
    if with_corrupt:
        cols.append((CORRUPT, "string"))
    return cols
