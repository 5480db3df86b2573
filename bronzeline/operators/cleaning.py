"""Whole-table cleaning transforms.  Each keeps the row count and is one projection."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeline.functions import rules
from bronzeline.specs import CORRUPT, DECIMAL, FLAG, INGEST_DATE, INTEGER, TRUTHY, TableSpec


def normalize_flags(df: DataFrame, columns: list[str], truthy: tuple[str, ...] = TRUTHY) -> DataFrame:
    """Turn text flags into booleans in place: a listed token is true, other text false, NULL NULL."""
    return df.withColumns({c: rules.flag(c, truthy) for c in columns})


def parse_decimal_commas(df: DataFrame, columns: list[str]) -> DataFrame:
    """Read decimal-comma numbers as doubles in place; unparsable text is NULL."""
    return df.withColumns({c: rules.decimal(c) for c in columns})


def parse_grouped_integers(df: DataFrame, columns: list[str]) -> DataFrame:
    """Read space-grouped integers ('54 492') as ints in place; unparsable text is NULL."""
    return df.withColumns({c: rules.integer(c) for c in columns})


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by an explicit map, keeping column order and ignoring absent names.

    A map whose target is also another entry's source is rejected, because
    Spark applies renames in sequence and would merge the two columns.
    """
    chained = set(mapping.values()) & {k for k, v in mapping.items() if k != v}
    if chained:
        raise ValueError(f"rename targets are also renamed sources: {sorted(chained)}")
    present = {k: v for k, v in mapping.items() if k in df.columns and k != v}
    return df.withColumnsRenamed(present) if present else df


def check_batch_date(ingest_date: str) -> str:
    """Return the date unchanged when it is a real calendar date written YYYY-MM-DD."""
    try:
        parsed = _dt.date.fromisoformat(ingest_date)
    except (TypeError, ValueError):
        parsed = None
    if parsed is None or parsed.isoformat() != ingest_date:
        raise ValueError(f"ingest_date must be a real date written YYYY-MM-DD, got {ingest_date!r}")
    return ingest_date


def stamp_ingest_date(df: DataFrame, ingest_date: str) -> DataFrame:
    """Append the batch date as a constant string column, after checking it is a real date."""
    return df.withColumn(INGEST_DATE, F.lit(check_batch_date(ingest_date)))


def select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project named columns; an unknown name is an analysis error."""
    return df.select(*columns)


def clean_by_spec(df: DataFrame, table: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply a table's rules to text columns named by their bronze names.

    Output: the spec's columns in order, then ``ingest_date``, then ``keep``
    (lineage or ``_corrupt``) when present in the input.  All flags go through one expression over
    their array: written out for each of many columns, the rules make a method that Java no longer compiles.
    """
    flags = table.names_with_rule(FLAG)
    others = [rules.apply_rule(c.rule, c.bronze).alias(c.bronze) for c in table.columns if c.rule != FLAG]
    others += [INGEST_DATE, *[k for k in keep if k in df.columns]]
    if not flags:
        return df.select(*others)
    rows = df.select(*others, F.transform(F.array(*flags), lambda c: rules.flag(c)).alias("_flags"))
    read = {c: F.col("_flags")[i].alias(c) for i, c in enumerate(flags)}
    return rows.select(*[read.get(c, c) for c in table.bronze_names], *rows.columns[len(table.columns) - len(flags):-1])


def clean_stepwise(df: DataFrame, table: TableSpec) -> DataFrame:
    """The same cleaning expressed as the individual operators, for composition by callers."""
    return (df.transform(normalize_flags, table.names_with_rule(FLAG))
              .transform(parse_decimal_commas, table.names_with_rule(DECIMAL))
              .transform(parse_grouped_integers, table.names_with_rule(INTEGER)))


def corrupt_marker(expected_fields: int) -> F.Column:
    """The raw line when the record's field count differs from the expected one, else NULL."""
    return F.when(F.col("field_count") != expected_fields, F.col("line")).alias(CORRUPT)
