"""Keep one row per key: the row whose ordering tuple is greatest.

The winner is chosen with ``max(struct(order..., row))``, an ordinary
aggregate: Spark combines it map-side before the shuffle, so a hot key (an
account holding a third of all rows) reaches the reducer as one row per input
partition instead of all its rows.  In struct comparisons NULL is lowest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: list[tuple[str, Column]], order: list[Column | str],
                  columns: list[str], only: Column | None = None, counted: str | None = None,
                  summed: str | None = None) -> DataFrame:
    """One row per key value.

    ``keys``: (output name, key expression); ``order``: tie-break expressions,
    most significant first, of which columns given by name are carried only once; ``columns``: output columns in order, where a key
    name takes the key value and any other name that column of the winning row.
    ``only`` restricts the candidates to rows where it is true.  It is applied
    inside the aggregate rather than as a filter, so the optimizer cannot push
    it below the projection that parses the rows and parse them twice.
    ``counted`` names one more column: how many candidates the key had.  The column ``summed`` is
    the sum over a key's rows, not the winner's value.
    """
    key_names = {k for k, _ in keys}
    held = {o: f"o{i}" for i, o in enumerate(order) if isinstance(o, str)}
    payload = [c for c in columns if c not in key_names and c not in held and c != summed]
    candidate = F.struct(*[(F.col(o) if isinstance(o, str) else o).alias(f"o{i}") for i, o in enumerate(order)],
                         *([F.struct(*[F.col(c) for c in payload]).alias("row")] if payload else []))
    if only is not None:
        candidate = F.when(only, candidate)
    grouped = df.groupBy(*[e.alias(k) for k, e in keys]).agg(
        F.max(candidate).alias("w"), *([F.count(candidate).alias(counted)] if counted else []),
        *([F.sum(summed).alias(summed)] if summed else []))
    if only is not None:
        grouped = grouped.where(F.col("w").isNotNull())
    won = lambda c: F.col("w")[held[c]] if c in held else F.col("w.row").getField(c)
    return grouped.select(*[F.col(c) if c in key_names or c == summed else won(c).alias(c) for c in columns],
                          *([counted] if counted else []))


def text_struct(columns: list[str]) -> Column:
    """Struct of columns as text, for ordering rows by their raw fields in column order."""
    return F.struct(*[F.col(c).cast("string").alias(c) for c in columns])
