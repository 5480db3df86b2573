"""Table transforms: cleaning, bronze rules, latest-row selection and profiling."""

from bronzeline.operators.bronze import services_bronze, services_bronze_from_lines, table_bronze
from bronzeline.operators.cleaning import (
    clean_by_spec,
    normalize_flags,
    parse_decimal_commas,
    parse_grouped_integers,
    rename_columns,
    select_columns,
    stamp_ingest_date,
)
from bronzeline.operators.latest import latest_by_key

__all__ = [
    "clean_by_spec",
    "latest_by_key",
    "normalize_flags",
    "parse_decimal_commas",
    "parse_grouped_integers",
    "rename_columns",
    "select_columns",
    "services_bronze",
    "services_bronze_from_lines",
    "stamp_ingest_date",
    "table_bronze",
]
