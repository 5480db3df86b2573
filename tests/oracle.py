"""Compare a Spark job's result with a DuckDB statement over the same landing tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

LANDING_TABLES = ["services_raw_lines", "services_file_arrivals", "status_raw", "demographics_raw", "locations_raw", "zip_population_raw"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LANDING_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """True when both sides hold the same rows (as multisets) under the same column names."""
    rel = con.sql(sql)
    d_cols = list(rel.columns)
    s_cols = list(spark_df.columns)
    if d_cols != s_cols:
        return False, f"columns differ: spark {s_cols} duckdb {d_cols}"
    s = normalised(tuple(r) for r in spark_df.collect())
    d = normalised(rel.fetchall())
    if s == d:
        return True, f"{sum(s.values())} rows"
    only_s = list((s - d).elements())[:3]
    only_d = list((d - s).elements())[:3]
    return False, (f"spark {sum(s.values())} rows, duckdb {sum(d.values())} rows; "
                   f"only in spark {only_s}; only in duckdb {only_d}")
