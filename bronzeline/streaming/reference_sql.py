"""Reference SQL (DuckDB dialect) for the streams whose result differs from a batch job's."""

from bronzeline.plans.reference_sql import folder_sql

# Arrived data lines per folder value, for folders with at least one data line.
LINES_PER_FOLDER_SQL = f"""
SELECT {folder_sql()} AS ingest_date, count(*) AS lines FROM services_raw_lines WHERE line_no > 1 GROUP BY 1"""
