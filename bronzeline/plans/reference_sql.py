"""Reference SQL (DuckDB dialect) stating what the plan jobs return.

Each constant answers one job over the landing tables registered as views
under their own names (``services_raw_lines``, ``status_raw``,
``demographics_raw``, ``locations_raw``, ``zip_population_raw``).  The SQL
re-states the rules independently of the Spark code (it splits lines with
list functions, picks winners with ``row_number``), so comparing the two
checks the Spark jobs.  Jobs whose answer is approximate, learned or depends
on where a table was written have no constant here.
"""

from __future__ import annotations

from bronzeline.specs import (
    DECIMAL,
    DEMOGRAPHICS,
    FLAG,
    INTEGER,
    LOCATIONS,
    POPULATION,
    SERVICES,
    SERVICES_HEADER,
    STATUS,
    TableSpec,
)


def flag_sql(x: str) -> str:
    return f"(lower(trim({x}, ' ')) IN ('y', 'yes', 'true', 't', '1'))"


def decimal_sql(x: str) -> str:
    d = f"replace({x}, ',', '.')"
    return (f"(CASE WHEN regexp_full_match({d}, ' *[+-]?[0-9]+(\\.[0-9]+)? *') "
            f"THEN CAST(trim({d}, ' ') AS DOUBLE) END)")


def integer_sql(x: str) -> str:
    p = f"replace({x}, ' ', '')"
    return f"(CASE WHEN regexp_full_match({p}, '[+-]?[0-9]+') THEN TRY_CAST({p} AS INTEGER) END)"


def rule_sql(rule: str, x: str) -> str:
    return {FLAG: flag_sql, DECIMAL: decimal_sql, INTEGER: integer_sql}.get(rule, lambda v: v)(x)


def valid_date_sql(x: str) -> str:
    return (f"coalesce(regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND strftime(try_strptime({x}, '%Y-%m-%d'), '%Y-%m-%d') = {x}, false)")


def folder_sql(path: str = "file_path") -> str:
    return f"regexp_extract({path}, 'ingest_date=([^/]*)', 1)"


def _field(k: int) -> str:
    p = f"replace(parts[{k}], chr(1), ';')"
    return (f"nullif(CASE WHEN length({p}) >= 2 AND starts_with({p}, '\"') AND ends_with({p}, '\"') "
            f"THEN substr({p}, 2, length({p}) - 2) ELSE {p} END, '')")


def _clean_cols(table: TableSpec) -> str:
    return ", ".join(f"{rule_sql(c.rule, c.bronze)} AS {c.bronze}" for c in table.columns)


SERVICES_COLS = ", ".join(SERVICES.bronze_names)

# Services data lines split into the 29 expected text fields: a ';' inside
# double quotes is first swapped for chr(1), so it does not split.
SERVICES_RECORDS_CTE = f"""
services_split AS (
  SELECT file_path, line_no, line, {folder_sql()} AS ingest_date,
         string_split(array_to_string(list_transform(string_split(line, '"'),
             lambda x, i: CASE WHEN i % 2 = 0 THEN replace(x, ';', chr(1)) ELSE x END), '"'), ';') AS parts
  FROM services_raw_lines WHERE line_no > 1
),
services_records AS (
  SELECT file_path, line_no, line, ingest_date, {valid_date_sql('ingest_date')} AS date_valid,
         len(parts) AS field_count,
         {", ".join(f"{_field(i + 1)} AS {c}" for i, c in enumerate(SERVICES.bronze_names))}
  FROM services_split
),
services_bronze AS (
  SELECT {_clean_cols(SERVICES)}, ingest_date,
         CASE WHEN field_count <> 29 THEN line END AS _corrupt, file_path, line_no
  FROM services_records WHERE date_valid
)"""

SERVICES_CURRENT_CTE = f"""
services_current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT trim(customer_id, ' ') AS customer_id, upper(trim(quarter, ' ')) AS quarter,
           * EXCLUDE (customer_id, quarter),
           row_number() OVER (PARTITION BY trim(customer_id, ' '), upper(trim(quarter, ' '))
                              ORDER BY ingest_date DESC, file_path DESC, line_no DESC) AS rn
    FROM services_bronze
    WHERE _corrupt IS NULL AND coalesce(trim(customer_id, ' '), '') <> '')
  WHERE rn = 1
)"""


def _current_cte(name: str, table: TableSpec, keys: list[str]) -> str:
    raw_cols = table.bronze_names + ["ingest_date"]
    order = ", ".join(f"r.{c} DESC NULLS LAST" for c in ["ingest_date"] + raw_cols)
    key_exprs = {"customer_id": "trim(r.customer_id, ' ')", "quarter": "upper(trim(r.quarter, ' '))",
                 "ingest_date": "r.ingest_date"}
    part = ", ".join(key_exprs[k] for k in keys)
    cols = []
    for c in table.columns:
        cols.append(f"{key_exprs[c.bronze]} AS {c.bronze}" if c.bronze in keys
                    else f"{rule_sql(c.rule, 'r.' + c.bronze)} AS {c.bronze}")
    cols.append("r.ingest_date AS ingest_date")
    return f"""
{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {", ".join(cols)},
           row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS rn
    FROM {table.landing} r
    WHERE coalesce(trim(r.customer_id, ' '), '') <> '')
  WHERE rn = 1
)"""


STATUS_CURRENT_CTE = _current_cte("status_current", STATUS, ["customer_id", "quarter"])
DEMOGRAPHICS_CURRENT_CTE = _current_cte("demographics_current", DEMOGRAPHICS, ["customer_id"])
LOCATIONS_CURRENT_CTE = _current_cte("locations_current", LOCATIONS, ["customer_id"])
DEMOGRAPHICS_VERSIONS_CTE = _current_cte("demographics_versions", DEMOGRAPHICS, ["customer_id", "ingest_date"])
LOCATIONS_VERSIONS_CTE = _current_cte("locations_versions", LOCATIONS, ["customer_id", "ingest_date"])

POPULATION_BRONZE_CTE = f"""
population_bronze AS (SELECT {_clean_cols(POPULATION)}, ingest_date FROM zip_population_raw)"""

POPULATION_CURRENT_CTE = POPULATION_BRONZE_CTE + """,
population_current AS (
  SELECT zip_code, id, population, ingest_date FROM (
    SELECT *, row_number() OVER (PARTITION BY zip_code ORDER BY ingest_date DESC, population DESC NULLS LAST,
                                                         id DESC NULLS LAST) AS rn
    FROM population_bronze WHERE zip_code IS NOT NULL)
  WHERE rn = 1
)"""

CHURNED_CTE = """
churned AS (SELECT customer_id, coalesce(bool_or(churn_value = 1), false) AS churned
            FROM status_current GROUP BY customer_id)"""

LATEST_QUARTER_CTE = """
latest_quarter AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY quarter DESC) AS rn FROM services_current)
  WHERE rn = 1
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


BRONZE_SERVICES_LOAD_SQL = _with(SERVICES_RECORDS_CTE) + f"""
SELECT {SERVICES_COLS}, ingest_date, _corrupt FROM services_bronze"""

BRONZE_SERVICES_DRY_RUN_SQL = _with(SERVICES_RECORDS_CTE) + """
SELECT 'count' AS section, 'rows' AS name, CAST(count(*) AS VARCHAR) AS value FROM services_bronze
UNION ALL SELECT DISTINCT 'distinct', 'contract', contract FROM services_bronze
UNION ALL SELECT DISTINCT 'distinct', 'internet_type', internet_type FROM services_bronze
UNION ALL SELECT * FROM (VALUES """ + ", ".join(
    f"('schema', '{c.bronze}', '{c.bronze_type}')" for c in SERVICES.columns) + """,
    ('schema', 'ingest_date', 'string')) t(section, name, value)"""


def _bronze_table_sql(table: TableSpec) -> str:
    return f"SELECT {_clean_cols(table)}, ingest_date FROM {table.landing}"


BRONZE_STATUS_LOAD_SQL = _bronze_table_sql(STATUS)
BRONZE_DEMOGRAPHICS_LOAD_SQL = _bronze_table_sql(DEMOGRAPHICS)
BRONZE_LOCATIONS_LOAD_SQL = _bronze_table_sql(LOCATIONS)
BRONZE_POPULATION_LOAD_SQL = _bronze_table_sql(POPULATION)

SERVICES_ROWS_PER_VALID_DATE_CTE = f"""
services_dates AS (
  SELECT {folder_sql()} AS ingest_date, count(*) FILTER (WHERE line_no > 1) AS rows_written
  FROM services_raw_lines GROUP BY 1 HAVING {valid_date_sql(folder_sql('min(file_path)'))}
)"""

BRONZE_ALL_TABLES_LOAD_SQL = _with(SERVICES_ROWS_PER_VALID_DATE_CTE) + """
SELECT 'services' AS table_name, ingest_date, rows_written FROM services_dates
UNION ALL SELECT 'status', ingest_date, count(*) FROM status_raw GROUP BY ingest_date
UNION ALL SELECT 'demographics', ingest_date, count(*) FROM demographics_raw GROUP BY ingest_date
UNION ALL SELECT 'locations', ingest_date, count(*) FROM locations_raw GROUP BY ingest_date
UNION ALL SELECT 'population', ingest_date, count(*) FROM zip_population_raw GROUP BY ingest_date"""

RAW_SERVICES_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM services_raw_lines WHERE line_no > 1"

LANDING_SCAN_ONE_DATE_SQL = _with(SERVICES_RECORDS_CTE) + f"""
SELECT {SERVICES_COLS}, ingest_date FROM services_records WHERE ingest_date = '2024-07-15'"""


def _typed(c) -> str:
    if c.rule == INTEGER:
        return f"(CASE WHEN regexp_full_match({c.bronze}, '[+-]?[0-9]+') THEN TRY_CAST({c.bronze} AS INTEGER) END)"
    if c.rule == DECIMAL:
        return f"(CASE WHEN regexp_full_match({c.bronze}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({c.bronze} AS DOUBLE) END)"
    return c.bronze


TYPED_SERVICES_SCAN_SQL = _with(SERVICES_RECORDS_CTE) + f"""
SELECT {", ".join(f"{_typed(c)} AS {c.bronze}" for c in SERVICES.columns)}, ingest_date FROM services_records"""

PERMISSIVE_SERVICES_SCAN_SQL = _with(SERVICES_RECORDS_CTE) + f"""
SELECT {SERVICES_COLS}, CASE WHEN field_count <> 29 THEN line END AS _corrupt, file_path, line_no
FROM services_records"""

LANDING_FILE_INVENTORY_SQL = f"""
SELECT file_path, {folder_sql()} AS folder_date, {valid_date_sql(folder_sql())} AS date_valid,
       count(*) FILTER (WHERE line_no > 1) AS data_lines,
       coalesce(starts_with(max(line) FILTER (WHERE line_no = 1), chr(65279)), false) AS has_bom,
       coalesce(regexp_replace(max(line) FILTER (WHERE line_no = 1), '^' || chr(65279), '') = '{SERVICES_HEADER}',
                false) AS header_ok,
       coalesce(CAST(len(string_split(max(line) FILTER (WHERE line_no = 1), ';')) AS INTEGER), 0) AS header_fields
FROM services_raw_lines GROUP BY file_path"""

CORRUPT_LINE_QUARANTINE_SQL = _with(SERVICES_RECORDS_CTE) + """
SELECT file_path, line_no, line, CAST(field_count AS INTEGER) AS field_count FROM services_records
WHERE field_count <> 29"""

INVALID_DATE_QUARANTINE_SQL = f"""
SELECT file_path, {folder_sql()} AS folder_value, line_no, line FROM services_raw_lines
WHERE NOT {valid_date_sql(folder_sql())}"""

RAW_ROWS_BY_DATE_SQL = f"""
SELECT 'services' AS table_name, {folder_sql()} AS ingest_date, count(*) AS rows
FROM services_raw_lines WHERE line_no > 1 GROUP BY 2
UNION ALL SELECT 'status', ingest_date, count(*) FROM status_raw GROUP BY ingest_date
UNION ALL SELECT 'demographics', ingest_date, count(*) FROM demographics_raw GROUP BY ingest_date
UNION ALL SELECT 'locations', ingest_date, count(*) FROM locations_raw GROUP BY ingest_date
UNION ALL SELECT 'population', ingest_date, count(*) FROM zip_population_raw GROUP BY ingest_date"""

DISTINCT_CONTRACT_VALUES_SQL = _with(SERVICES_RECORDS_CTE) + "SELECT DISTINCT contract FROM services_bronze"
DISTINCT_INTERNET_TYPES_SQL = _with(SERVICES_RECORDS_CTE) + "SELECT DISTINCT internet_type FROM services_bronze"

PREVIEW_BRONZE_SERVICES_SQL = _with(SERVICES_RECORDS_CTE) + f"""
SELECT {SERVICES_COLS}, ingest_date FROM services_bronze
ORDER BY customer_id ASC NULLS LAST, ingest_date, file_path, line_no LIMIT 10"""

_FLAGS = SERVICES.names_with_rule(FLAG)
_DECIMALS = SERVICES.names_with_rule(DECIMAL)

FLAG_TOKEN_PROFILE_SQL = _with(SERVICES_RECORDS_CTE) + f"""
SELECT column_name, raw_token, count(*) AS rows, {flag_sql('raw_token')} AS as_flag
FROM (SELECT {", ".join(_FLAGS)} FROM services_records WHERE field_count = 29)
UNPIVOT INCLUDE NULLS (raw_token FOR column_name IN ({", ".join(_FLAGS)}))
GROUP BY column_name, raw_token"""

DECIMAL_PARSE_FAILURES_SQL = _with(SERVICES_RECORDS_CTE) + f"""
SELECT column_name, raw_value, count(*) AS rows FROM (
  UNPIVOT (SELECT {", ".join(_DECIMALS)} FROM services_records WHERE field_count = 29)
  ON {", ".join(_DECIMALS)} INTO NAME column_name VALUE raw_value)
WHERE raw_value IS NOT NULL AND {decimal_sql('raw_value')} IS NULL
GROUP BY column_name, raw_value"""


def _int_failures(table_name: str, source: str, cols: list[str]) -> str:
    return f"""
SELECT '{table_name}' AS table_name, column_name, raw_value, count(*) AS rows FROM (
  UNPIVOT (SELECT {", ".join(cols)} FROM {source}) ON {", ".join(cols)} INTO NAME column_name VALUE raw_value)
WHERE raw_value IS NOT NULL AND {integer_sql('raw_value')} IS NULL GROUP BY column_name, raw_value"""


INTEGER_PARSE_FAILURES_SQL = _with(SERVICES_RECORDS_CTE) + "\nUNION ALL".join([
    _int_failures("services", "services_records WHERE field_count = 29", SERVICES.names_with_rule(INTEGER)),
    _int_failures("status", "status_raw", STATUS.names_with_rule(INTEGER)),
    _int_failures("demographics", "demographics_raw", DEMOGRAPHICS.names_with_rule(INTEGER)),
    _int_failures("population", "zip_population_raw", POPULATION.names_with_rule(INTEGER)),
])

BRONZE_NULL_PROFILE_SQL = _with(SERVICES_RECORDS_CTE) + f"""
SELECT ingest_date, column_name, count(*) AS rows, sum(is_null) AS nulls FROM (
  UNPIVOT (SELECT ingest_date, {", ".join(f"CAST({c} IS NULL AS INTEGER) AS {c}" for c in SERVICES.bronze_names)}
           FROM services_bronze)
  ON {SERVICES_COLS} INTO NAME column_name VALUE is_null)
GROUP BY ingest_date, column_name"""

_NUMERIC = [c.bronze for c in SERVICES.columns if c.rule in (INTEGER, DECIMAL)]

BRONZE_NUMERIC_SUMMARY_SQL = _with(SERVICES_RECORDS_CTE) + f"""
SELECT column_name, count(v) AS n, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUMERIC)} FROM services_bronze
      WHERE _corrupt IS NULL)
UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(_NUMERIC)}))
GROUP BY column_name"""

REPEATED_LINE_REPORT_SQL = """
SELECT file_path, line, count(*) AS copies, min(line_no) AS first_line_no
FROM services_raw_lines WHERE line_no > 1 GROUP BY file_path, line HAVING count(*) >= 2"""

RESENT_FILE_REPORT_SQL = f"""
WITH files AS (
  SELECT file_path, {folder_sql()} AS folder, count(*) AS lines,
         string_agg(CAST(line_no AS VARCHAR) || chr(1) || line, chr(2) ORDER BY line_no) AS body
  FROM services_raw_lines GROUP BY file_path
),
firsts AS (SELECT file_path, folder, lines, body,
                  first_value(file_path) OVER (PARTITION BY lines, body ORDER BY folder, file_path) AS original_path,
                  first_value(folder) OVER (PARTITION BY lines, body ORDER BY folder, file_path) AS original_folder
           FROM files)
SELECT file_path, original_path, lines FROM firsts WHERE original_folder < folder"""

LATE_ROWS_BY_QUARTER_SQL = _with(SERVICES_RECORDS_CTE) + """,
q AS (
  SELECT upper(trim(quarter, ' ')) AS quarter, CAST(ingest_date AS DATE) AS d FROM services_records
  WHERE field_count = 29 AND date_valid AND upper(trim(quarter, ' ')) IN ('Q1', 'Q2', 'Q3', 'Q4')
),
ends AS (
  SELECT quarter, d, CAST(CASE quarter WHEN 'Q1' THEN 3 WHEN 'Q2' THEN 6 WHEN 'Q3' THEN 9 ELSE 12 END AS INTEGER) AS m,
         CAST(CASE quarter WHEN 'Q1' THEN 31 WHEN 'Q2' THEN 30 WHEN 'Q3' THEN 30 ELSE 31 END AS INTEGER) AS dd
  FROM q
),
lags AS (
  SELECT quarter, date_diff('day', CASE WHEN make_date(year(d), m, dd) < d THEN make_date(year(d), m, dd)
                                        ELSE make_date(year(d) - 1, m, dd) END, d) AS lag_days
  FROM ends
)
SELECT quarter, count(*) AS records, count(*) FILTER (WHERE lag_days > 45) AS late,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM lags GROUP BY quarter"""

TOP_CUSTOMERS_BY_LINES_SQL = _with(SERVICES_RECORDS_CTE) + """,
ids AS (SELECT trim(customer_id, ' ') AS customer_id FROM services_records
        WHERE coalesce(trim(customer_id, ' '), '') <> ''),
counts AS (SELECT customer_id, count(*) AS lines FROM ids GROUP BY customer_id)
SELECT customer_id, lines, lines / (SELECT count(*) FROM ids) AS share FROM counts
ORDER BY lines DESC, customer_id LIMIT 20"""

STATUS_LABEL_CONFLICTS_SQL = f"""
SELECT customer_id, quarter, ingest_date, churn_label, churn_value, customer_status FROM status_raw
WHERE NOT coalesce(({flag_sql('churn_label')} AND {integer_sql('churn_value')} = 1
                    AND lower(trim(customer_status, ' ')) = 'churned')
                   OR (NOT {flag_sql('churn_label')} AND {integer_sql('churn_value')} = 0
                       AND lower(trim(customer_status, ' ')) <> 'churned'), false)"""

SERVICES_CURRENT_BY_QUARTER_SQL = _with(SERVICES_RECORDS_CTE, SERVICES_CURRENT_CTE) + f"""
SELECT {SERVICES_COLS}, ingest_date FROM services_current"""

BRONZE_BACKFILL_PENDING_DATES_SQL = _with(SERVICES_ROWS_PER_VALID_DATE_CTE) + """
SELECT ingest_date, rows_written AS rows FROM services_dates WHERE rows_written > 0"""

BRONZE_DATE_REPLACE_SQL = BRONZE_SERVICES_LOAD_SQL

STATUS_CURRENT_BY_QUARTER_SQL = _with(STATUS_CURRENT_CTE) + "SELECT * FROM status_current"
DEMOGRAPHICS_CURRENT_SQL = _with(DEMOGRAPHICS_CURRENT_CTE) + "SELECT * FROM demographics_current"
LOCATIONS_CURRENT_SQL = _with(LOCATIONS_CURRENT_CTE) + "SELECT * FROM locations_current"
POPULATION_CURRENT_SQL = _with(POPULATION_CURRENT_CTE) + "SELECT * FROM population_current"

LOCATION_HISTORY_SQL = _with(LOCATIONS_VERSIONS_CTE) + """,
marked AS (
  SELECT *, lag(ingest_date) OVER w IS NULL
            OR zip_code IS DISTINCT FROM lag(zip_code) OVER w OR city IS DISTINCT FROM lag(city) OVER w
            OR state IS DISTINCT FROM lag(state) OVER w OR country IS DISTINCT FROM lag(country) OVER w AS keep
  FROM locations_versions WINDOW w AS (PARTITION BY customer_id ORDER BY ingest_date)
),
kept AS (SELECT * FROM marked WHERE keep)
SELECT customer_id, zip_code, city, state, country, ingest_date AS valid_from,
       lead(ingest_date) OVER (PARTITION BY customer_id ORDER BY ingest_date) AS valid_to,
       lead(ingest_date) OVER (PARTITION BY customer_id ORDER BY ingest_date) IS NULL AS is_current
FROM kept"""

_DEMO_FIELDS = ["gender", "age", "senior_citizen", "married", "dependents", "number_of_dependents"]

DEMOGRAPHICS_CORRECTIONS_SQL = _with(DEMOGRAPHICS_VERSIONS_CTE) + f"""
SELECT customer_id, ingest_date, changed_columns FROM (
  SELECT customer_id, ingest_date, lag(ingest_date) OVER w AS prev,
         concat_ws(',', {", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END"
                                    for c in _DEMO_FIELDS)}) AS changed_columns
  FROM demographics_versions WINDOW w AS (PARTITION BY customer_id ORDER BY ingest_date))
WHERE prev IS NOT NULL AND changed_columns <> ''"""

POPULATION_REVISIONS_SQL = _with(POPULATION_BRONZE_CTE) + """,
per_date AS (SELECT zip_code, ingest_date, max(population) AS population FROM population_bronze
             WHERE zip_code IS NOT NULL GROUP BY zip_code, ingest_date)
SELECT zip_code, ingest_date, previous_population, population FROM (
  SELECT zip_code, ingest_date, population,
         lag(population) OVER w AS previous_population, lag(ingest_date) OVER w AS prev
  FROM per_date WINDOW w AS (PARTITION BY zip_code ORDER BY ingest_date))
WHERE prev IS NOT NULL AND population IS DISTINCT FROM previous_population"""

CUSTOMER_360_SQL = _with(SERVICES_RECORDS_CTE, SERVICES_CURRENT_CTE, STATUS_CURRENT_CTE,
                         DEMOGRAPHICS_CURRENT_CTE, LOCATIONS_CURRENT_CTE, POPULATION_CURRENT_CTE) + """
SELECT s.customer_id, s.quarter, s.contract, s.monthly_charge, st.churn_value, st.satisfaction_score,
       st.customer_status, d.age, d.gender, l.zip_code, l.city, p.population
FROM services_current s
LEFT JOIN status_current st ON st.customer_id = s.customer_id AND st.quarter = s.quarter
LEFT JOIN demographics_current d ON d.customer_id = s.customer_id
LEFT JOIN locations_current l ON l.customer_id = s.customer_id
LEFT JOIN population_current p ON p.zip_code = l.zip_code"""

ORPHAN_CUSTOMER_IDS_SQL = _with(SERVICES_RECORDS_CTE) + """,
ids AS (
  SELECT trim(customer_id, ' ') AS id, 's' AS src FROM services_bronze WHERE _corrupt IS NULL
  UNION ALL SELECT trim(customer_id, ' '), 't' FROM status_raw
  UNION ALL SELECT trim(customer_id, ' '), 'd' FROM demographics_raw
  UNION ALL SELECT trim(customer_id, ' '), 'l' FROM locations_raw
),
flags AS (
  SELECT id AS customer_id, bool_or(src = 's') AS in_services, bool_or(src = 't') AS in_status,
         bool_or(src = 'd') AS in_demographics, bool_or(src = 'l') AS in_locations
  FROM ids WHERE coalesce(id, '') <> '' GROUP BY id
)
SELECT * FROM flags WHERE NOT (in_services AND in_status AND in_demographics AND in_locations)"""

CHURN_RATE_BY_QUARTER_SQL = _with(STATUS_CURRENT_CTE) + """
SELECT quarter, count(*) AS customers, count(*) FILTER (WHERE churn_value = 1) AS churned,
       count(*) FILTER (WHERE churn_value = 1) / count(*) AS churn_rate
FROM status_current GROUP BY quarter"""

_LATEST_WITH_CHURN = _with(SERVICES_RECORDS_CTE, SERVICES_CURRENT_CTE, STATUS_CURRENT_CTE, CHURNED_CTE,
                           LATEST_QUARTER_CTE) + """,
base AS (SELECT lq.*, coalesce(c.churned, false) AS churned FROM latest_quarter lq
         LEFT JOIN churned c ON c.customer_id = lq.customer_id)
"""


def _rate_sql(group_expr: str, name: str) -> str:
    return _LATEST_WITH_CHURN + f"""
SELECT {group_expr} AS {name}, count(*) AS customers, count(*) FILTER (WHERE churned) AS churned,
       count(*) FILTER (WHERE churned) / count(*) AS churn_rate
FROM base GROUP BY 1"""


CHURN_RATE_BY_CONTRACT_SQL = _rate_sql("lower(trim(contract, ' '))", "contract")
CHURN_RATE_BY_INTERNET_TYPE_SQL = _rate_sql("lower(trim(internet_type, ' '))", "internet_type")
CHURN_BY_TENURE_BAND_SQL = _rate_sql(
    "CAST(CASE WHEN tenure_in_months > 0 THEN floor((tenure_in_months - 1) / 12) * 12 + 1 END AS INTEGER)", "band")

CHURN_BY_AGE_GROUP_SQL = _with(STATUS_CURRENT_CTE, CHURNED_CTE, DEMOGRAPHICS_CURRENT_CTE) + """
SELECT CASE WHEN d.age IS NOT NULL THEN d.age >= 65 END AS senior, count(*) AS customers,
       count(*) FILTER (WHERE coalesce(c.churned, false)) AS churned,
       count(*) FILTER (WHERE coalesce(c.churned, false)) / count(*) AS churn_rate
FROM demographics_current d LEFT JOIN churned c ON c.customer_id = d.customer_id GROUP BY 1"""

REVENUE_BY_QUARTER_SQL = _with(SERVICES_RECORDS_CTE, SERVICES_CURRENT_CTE) + """
SELECT quarter, count(*) AS customers, count(monthly_charge) AS billed, sum(monthly_charge) AS monthly_revenue,
       CASE WHEN count(monthly_charge) > 0 THEN sum(monthly_charge) / count(monthly_charge) END AS avg_charge,
       sum(coalesce(total_refunds, 0.0)) AS refunds
FROM services_current GROUP BY quarter"""

SATISFACTION_DISTRIBUTION_SQL = _with(STATUS_CURRENT_CTE) + """
SELECT quarter, satisfaction_score, churn_value, count(*) AS rows FROM status_current GROUP BY ALL"""

TOP_CHURN_REASONS_SQL = _with(STATUS_CURRENT_CTE) + """,
r AS (SELECT trim(churn_reason, ' ') AS reason, churn_category FROM status_current
      WHERE churn_value = 1 AND churn_reason IS NOT NULL),
per_reason AS (SELECT reason, count(*) AS rows FROM r GROUP BY reason),
cats AS (SELECT reason, churn_category, count(*) AS c FROM r WHERE churn_category IS NOT NULL GROUP BY ALL),
top_cat AS (SELECT reason, arg_min(churn_category, (-c, churn_category)) AS top_category FROM cats GROUP BY reason)
SELECT p.reason, p.rows, CAST(row_number() OVER (ORDER BY p.rows DESC, p.reason) AS INTEGER) AS rank,
       t.top_category
FROM per_reason p LEFT JOIN top_cat t ON t.reason = p.reason
ORDER BY p.rows DESC, p.reason LIMIT 10"""

CHURN_SCORE_CALIBRATION_SQL = _with(STATUS_CURRENT_CTE) + """
SELECT CAST(least(floor(churn_score / 10), 9) AS INTEGER) AS decile, count(*) AS rows,
       avg(churn_score) AS mean_score, avg(churn_value) AS churn_rate
FROM status_current WHERE churn_score IS NOT NULL AND churn_value IS NOT NULL GROUP BY 1"""

CLTV_CATEGORY_MISMATCH_SQL = f"""
WITH b AS ({BRONZE_STATUS_LOAD_SQL}),
c AS (SELECT *, regexp_extract(trim(cltv_category, ' '), '^(-?[0-9]+)-(-?[0-9]+)$', 1) AS lo,
                regexp_extract(trim(cltv_category, ' '), '^(-?[0-9]+)-(-?[0-9]+)$', 2) AS hi
      FROM b WHERE regexp_full_match(trim(cltv_category, ' '), '-?[0-9]+--?[0-9]+'))
SELECT customer_id, quarter, ingest_date, cltv, cltv_category FROM c
WHERE cltv IS NULL OR cltv < CAST(lo AS DOUBLE) OR cltv >= CAST(hi AS DOUBLE) + 1"""

CUSTOMERS_PER_CITY_SQL = _with(LOCATIONS_CURRENT_CTE) + """
SELECT lower(trim(state, ' ')) AS state, lower(trim(city, ' ')) AS city, count(*) AS customers,
       count(zip_code) AS with_zip
FROM locations_current GROUP BY 1, 2"""

ZIP_PENETRATION_SQL = _with(LOCATIONS_CURRENT_CTE, POPULATION_CURRENT_CTE) + """
SELECT l.zip_code, count(*) AS customers, any_value(p.population) AS population,
       CASE WHEN any_value(p.population) > 0 THEN 1000 * count(*) / any_value(p.population) END AS per_thousand
FROM locations_current l JOIN population_current p ON p.zip_code = l.zip_code GROUP BY l.zip_code"""

UNMATCHED_ZIP_CODES_SQL = _with(LOCATIONS_CURRENT_CTE, POPULATION_CURRENT_CTE) + """
SELECT l.zip_code, count(*) AS customers,
       coalesce(bool_or(regexp_full_match(l.zip_code, '[0-9]{1,4}')
                        AND lpad(l.zip_code, 5, '0') IN (SELECT zip_code FROM population_current)), false)
           AS padded_match
FROM locations_current l
WHERE l.zip_code IS NOT NULL AND l.zip_code NOT IN (SELECT zip_code FROM population_current)
GROUP BY l.zip_code"""

LAT_LONG_MISMATCH_SQL = f"""
WITH b AS ({BRONZE_LOCATIONS_LOAD_SQL}),
p AS (SELECT *, CASE WHEN strpos(lat_long, ',') > 0 THEN trim(split_part(lat_long, ',', 1), ' ') END AS a,
              CASE WHEN strpos(lat_long, ',') > 0 THEN trim(substr(lat_long, strpos(lat_long, ',') + 1), ' ') END AS o
      FROM b WHERE lat_long IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
n AS (SELECT *, CASE WHEN regexp_full_match(a, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(a AS DOUBLE) END AS av,
              CASE WHEN regexp_full_match(o, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(o AS DOUBLE) END AS ov FROM p)
SELECT customer_id, ingest_date, lat_long, latitude, longitude FROM n
WHERE av IS NULL OR ov IS NULL OR abs(av - latitude) > 0.000001 OR abs(ov - longitude) > 0.000001"""

_QUARTERLY = _with(SERVICES_RECORDS_CTE, SERVICES_CURRENT_CTE) + """,
qs AS (SELECT * FROM services_current WHERE quarter IN ('Q1', 'Q2', 'Q3', 'Q4'))
"""

CONTRACT_CHANGES_SQL = _QUARTERLY + """
SELECT customer_id, from_quarter, to_quarter, from_contract, to_contract FROM (
  SELECT customer_id, quarter AS from_quarter, lower(trim(contract, ' ')) AS from_contract,
         lead(quarter) OVER w AS to_quarter, lead(lower(trim(contract, ' '))) OVER w AS to_contract
  FROM qs WINDOW w AS (PARTITION BY customer_id ORDER BY quarter))
WHERE to_quarter IS NOT NULL AND from_contract IS DISTINCT FROM to_contract"""

CHARGES_CONSISTENCY_SQL = _with(SERVICES_RECORDS_CTE, SERVICES_CURRENT_CTE) + """
SELECT customer_id, quarter, monthly_charge, tenure_in_months, total_charges,
       total_charges / (monthly_charge * tenure_in_months) AS ratio
FROM services_current
WHERE monthly_charge IS NOT NULL AND tenure_in_months IS NOT NULL AND total_charges IS NOT NULL
  AND monthly_charge * tenure_in_months > 0
  AND (total_charges / (monthly_charge * tenure_in_months) < 0.8
       OR total_charges / (monthly_charge * tenure_in_months) > 1.25)"""

SERVICE_ADOPTION_BY_QUARTER_SQL = _with(SERVICES_RECORDS_CTE, SERVICES_CURRENT_CTE) + f"""
SELECT quarter, column_name, count(*) AS customers, count(v) AS known, count(*) FILTER (WHERE v) AS adopters,
       CASE WHEN count(v) > 0 THEN count(*) FILTER (WHERE v) / count(v) END AS share
FROM (SELECT quarter, {", ".join(_FLAGS)} FROM services_current)
UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(_FLAGS)}))
GROUP BY quarter, column_name"""

REFERRAL_SUMMARY_SQL = _LATEST_WITH_CHURN + """
SELECT churned, count(*) AS customers, count(*) FILTER (WHERE number_of_referrals > 0) AS with_referrals,
       avg(number_of_referrals) AS mean_referrals
FROM base GROUP BY churned"""

PAYMENT_METHOD_MIX_SQL = _with(SERVICES_RECORDS_CTE, SERVICES_CURRENT_CTE) + """
SELECT quarter, lower(trim(payment_method, ' ')) AS payment_method, paperless_billing, count(*) AS rows
FROM services_current GROUP BY 1, 2, 3"""


def _profile_selects(table_name: str, source: str, table: TableSpec) -> list[str]:
    cols = [(c.bronze, c.bronze_type) for c in table.columns] + [("ingest_date", "string")]
    return [f"SELECT '{table_name}' AS table_name, '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, "
            f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM {source}"
            for c, t in cols]


BRONZE_COLUMN_PROFILE_SQL = _with(
    SERVICES_RECORDS_CTE,
    f"\nstatus_b AS ({BRONZE_STATUS_LOAD_SQL})", f"\ndemographics_b AS ({BRONZE_DEMOGRAPHICS_LOAD_SQL})",
    f"\nlocations_b AS ({BRONZE_LOCATIONS_LOAD_SQL})", f"\npopulation_b AS ({BRONZE_POPULATION_LOAD_SQL})",
) + "\nUNION ALL ".join(
    _profile_selects("services", "services_bronze", SERVICES) + _profile_selects("status", "status_b", STATUS)
    + _profile_selects("demographics", "demographics_b", DEMOGRAPHICS)
    + _profile_selects("locations", "locations_b", LOCATIONS)
    + _profile_selects("population", "population_b", POPULATION))

BRONZE_SERVICES_DATE_RANGE_SQL = _with(SERVICES_RECORDS_CTE) + f"""
SELECT {SERVICES_COLS}, ingest_date, _corrupt FROM services_bronze
WHERE ingest_date >= '2024-07-01' AND ingest_date <= '2024-09-30'"""

QUARTER_COVERAGE_GAPS_SQL = _QUARTERLY + """
SELECT customer_id, min(quarter) AS first_quarter, max(quarter) AS last_quarter,
       CAST(CAST(substr(max(quarter), 2, 1) AS INTEGER) - CAST(substr(min(quarter), 2, 1) AS INTEGER) + 1 - count(*)
            AS INTEGER) AS missing
FROM qs GROUP BY customer_id
HAVING CAST(substr(max(quarter), 2, 1) AS INTEGER) - CAST(substr(min(quarter), 2, 1) AS INTEGER) + 1 - count(*) > 0"""

BRONZE_RECONCILIATION_SQL = _with(SERVICES_RECORDS_CTE) + f""",
per_file AS (
  SELECT file_path, {folder_sql()} AS ingest_date, count(*) FILTER (WHERE line_no > 1) AS data
  FROM services_raw_lines GROUP BY file_path
),
bad AS (SELECT ingest_date, count(*) AS corrupt FROM services_records WHERE field_count <> 29 GROUP BY ingest_date)
SELECT f.ingest_date, {valid_date_sql('f.ingest_date')} AS date_valid, sum(f.data) AS raw_lines,
       CASE WHEN {valid_date_sql('f.ingest_date')} THEN sum(f.data) ELSE 0 END AS bronze_rows,
       CASE WHEN {valid_date_sql('f.ingest_date')} THEN coalesce(any_value(b.corrupt), 0) ELSE 0 END AS corrupt_rows,
       count(*) AS files, count(*) FILTER (WHERE f.data = 0) AS header_only_files
FROM per_file f LEFT JOIN bad b ON b.ingest_date = f.ingest_date GROUP BY f.ingest_date"""

MONTHLY_CHARGE_BY_QUARTER_WIDE_SQL = _QUARTERLY + """
SELECT customer_id, max(monthly_charge) FILTER (WHERE quarter = 'Q1') AS q1,
       max(monthly_charge) FILTER (WHERE quarter = 'Q2') AS q2,
       max(monthly_charge) FILTER (WHERE quarter = 'Q3') AS q3,
       max(monthly_charge) FILTER (WHERE quarter = 'Q4') AS q4
FROM qs GROUP BY customer_id"""

STATUS_TRANSITIONS_SQL = _with(STATUS_CURRENT_CTE) + """
SELECT a.quarter AS from_quarter, lower(trim(a.customer_status, ' ')) AS from_status,
       lower(trim(b.customer_status, ' ')) AS to_status, count(*) AS customers
FROM status_current a JOIN status_current b ON b.customer_id = a.customer_id
 AND b.quarter = CASE a.quarter WHEN 'Q1' THEN 'Q2' WHEN 'Q2' THEN 'Q3' WHEN 'Q3' THEN 'Q4' END
GROUP BY 1, 2, 3"""

CHURNED_REVENUE_LOSS_SQL = _with(SERVICES_RECORDS_CTE, SERVICES_CURRENT_CTE, STATUS_CURRENT_CTE) + """
SELECT st.quarter, count(*) AS churned, count(s.monthly_charge) AS matched,
       coalesce(sum(s.monthly_charge), 0.0) AS lost_monthly_revenue
FROM status_current st LEFT JOIN services_current s ON s.customer_id = st.customer_id AND s.quarter = st.quarter
WHERE st.churn_value = 1 GROUP BY st.quarter"""

SERVICES_BIND_BY_HEADER_SQL = _with(SERVICES_RECORDS_CTE) + f""",
headers AS (
  SELECT file_path, list_transform(string_split(regexp_replace(line, '^' || chr(65279), ''), ';'),
                                   lambda n: CASE WHEN n = 'Customer ID' THEN 'CustomerID' ELSE n END) AS names
  FROM services_raw_lines WHERE line_no = 1
),
bound AS (
  SELECT s.ingest_date, s.line, len(s.parts) AS nf, len(h.names) AS nh,
         {", ".join(f"CASE WHEN list_position(h.names, '{c.raw}') > 0 THEN "
                    f"{_field(f'list_position(h.names, {chr(39)}{c.raw}{chr(39)})')} END AS {c.bronze}"
                    for c in SERVICES.columns)}
  FROM services_split s LEFT JOIN headers h ON h.file_path = s.file_path
  WHERE {valid_date_sql('s.ingest_date')}
)
SELECT {_clean_cols(SERVICES)}, ingest_date, CASE WHEN nf IS DISTINCT FROM nh THEN line END AS _corrupt FROM bound"""


# Job name -> reference SQL, for every job whose result the SQL states exactly.
GOLD_CHURN_CUBE_SQL = _with(SERVICES_RECORDS_CTE, SERVICES_CURRENT_CTE, STATUS_CURRENT_CTE, LOCATIONS_CURRENT_CTE) + """,
base AS (
  SELECT s.customer_id, s.quarter, lower(trim(s.contract, ' ')) AS contract,
         lower(trim(s.internet_type, ' ')) AS internet_type, lower(trim(l.state, ' ')) AS state,
         s.monthly_charge, t.churn_value
  FROM services_current s
  LEFT JOIN status_current t ON t.customer_id = s.customer_id AND t.quarter = s.quarter
  LEFT JOIN locations_current l ON l.customer_id = s.customer_id
)
SELECT concat_ws(',', CASE WHEN grouping(quarter) = 0 THEN 'quarter' END,
                 CASE WHEN grouping(contract) = 0 THEN 'contract' END,
                 CASE WHEN grouping(internet_type) = 0 THEN 'internet_type' END,
                 CASE WHEN grouping(state) = 0 THEN 'state' END) AS grouped_by,
       quarter, contract, internet_type, state, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (WHERE churn_value = 1) AS churned,
       count(DISTINCT customer_id) FILTER (WHERE churn_value = 1) / count(DISTINCT customer_id) AS churn_rate,
       sum(coalesce(monthly_charge, 0)) AS charges
FROM base GROUP BY CUBE (quarter, contract, internet_type, state) HAVING count(*) > 0"""

_CUSTOMERS_CTE = _with(SERVICES_RECORDS_CTE, SERVICES_CURRENT_CTE, STATUS_CURRENT_CTE, CHURNED_CTE, LATEST_QUARTER_CTE) + """,
customers AS (
  SELECT l.*, coalesce(c.churned, false) AS has_churned
  FROM latest_quarter l LEFT JOIN churned c ON c.customer_id = l.customer_id
)"""

_RISKS_CTE = """,
months AS (
  SELECT lower(trim(contract, ' ')) AS contract, tenure_in_months AS tenure,
         count(*) FILTER (WHERE has_churned) AS churned, count(*) FILTER (WHERE NOT has_churned) AS censored
  FROM customers WHERE tenure_in_months >= 1 GROUP BY 1, 2
),
risks AS (
  SELECT m.*, (SELECT sum(o.churned + o.censored) FROM months o
               WHERE o.contract IS NOT DISTINCT FROM m.contract AND o.tenure >= m.tenure) AS at_risk
  FROM months m
)"""

_SURVIVAL_SELECT = """
SELECT contract, tenure, at_risk, churned, censored,
       (SELECT product(1 - o.churned / o.at_risk) FROM risks o
        WHERE o.contract IS NOT DISTINCT FROM r.contract AND o.tenure <= r.tenure) AS survival
FROM risks r"""

CHURN_SURVIVAL_CURVE_SQL = _CUSTOMERS_CTE + _RISKS_CTE + _SURVIVAL_SELECT

#: Add-on services, in alphabetical order.
_ADDONS = ["device_protection_plan", "online_backup", "online_security", "premium_tech_support",
           "streaming_movies", "streaming_music", "streaming_tv", "unlimited_data"]

ADDON_BUNDLES_SQL = _CUSTOMERS_CTE + f""",
holdings AS (
  SELECT customer_id, has_churned,
         list_filter([{", ".join(f"CASE WHEN {c} THEN '{c}' END" for c in _ADDONS)}], lambda x: x IS NOT NULL) AS held
  FROM customers
),
bundles AS (
  SELECT list_filter([{", ".join(f"CASE WHEN (m // {1 << i}) % 2 = 1 THEN '{c}' END" for i, c in enumerate(_ADDONS))}],
                     lambda x: x IS NOT NULL) AS bundle
  FROM range(1, 256) t(m)
),
counted AS (
  SELECT bundle, count(*) AS customers, count(*) FILTER (WHERE has_churned) AS churned,
         count(*) / (SELECT count(*) FROM customers) AS share
  FROM holdings JOIN bundles ON list_has_all(held, bundle) GROUP BY bundle
)
SELECT array_to_string(bundle, ',') AS addons, len(bundle) AS size, customers, share,
       share / (SELECT product(s.share) FROM counted s WHERE len(s.bundle) = 1 AND list_has_all(c.bundle, s.bundle)) AS lift,
       churned, churned / customers AS churn_rate
FROM counted c WHERE share >= 0.05"""

REVENUE_RESTATEMENTS_SQL = _with(SERVICES_RECORDS_CTE) + """,
valid AS (
  SELECT trim(customer_id, ' ') AS customer_id, upper(trim(quarter, ' ')) AS quarter, monthly_charge,
         ingest_date, file_path, line_no
  FROM services_bronze WHERE _corrupt IS NULL AND coalesce(trim(customer_id, ' '), '') <> ''
),
months AS (
  SELECT strftime(last_day(CAST(m AS DATE)), '%Y-%m-%d') AS month_end,
         strftime(CAST(m AS DATE) - 1, '%Y-%m-%d') AS previous_end
  FROM (SELECT unnest(generate_series(date_trunc('month', CAST(min(ingest_date) AS DATE)),
                                      CAST(max(ingest_date) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m FROM valid)
),
known AS (
  SELECT * FROM valid JOIN months ON ingest_date <= month_end
  QUALIFY row_number() OVER (PARTITION BY month_end, customer_id, quarter
                             ORDER BY ingest_date DESC, file_path DESC, line_no DESC) = 1
)
SELECT k.month_end, k.quarter, count(*) AS customers, sum(coalesce(k.monthly_charge, 0)) AS monthly_revenue,
       count(*) FILTER (WHERE p.customer_id IS NULL) AS added,
       count(*) FILTER (WHERE p.customer_id IS NOT NULL AND k.monthly_charge IS DISTINCT FROM p.monthly_charge) AS changed
FROM known k LEFT JOIN known p ON p.month_end = k.previous_end AND p.customer_id = k.customer_id
                              AND p.quarter IS NOT DISTINCT FROM k.quarter
GROUP BY k.month_end, k.quarter"""

# The five bronze tables' rows with what decides about them.
_CUSTOMER_ROWS = "".join(f"""
  UNION ALL SELECT '{t.name}', ingest_date, trim(customer_id, ' '), coalesce(trim(customer_id, ' '), '') = '' FROM {t.landing}"""
                         for t in (STATUS, DEMOGRAPHICS, LOCATIONS))
BRONZE_ROWS_CTE = f"""{SERVICES_RECORDS_CTE},
bronze_rows AS (
  SELECT 'services' AS table_name, ingest_date, trim(customer_id, ' ') AS customer_id,
         _corrupt IS NOT NULL OR coalesce(trim(customer_id, ' '), '') = '' AS rejected FROM services_bronze{_CUSTOMER_ROWS}
  UNION ALL SELECT 'population', ingest_date, NULL, zip_code IS NULL FROM zip_population_raw
)"""

BRONZE_COMPACTION_SQL = _with(BRONZE_ROWS_CTE) + """
SELECT table_name, ingest_date, count(*) AS rows, 1 AS files FROM bronze_rows GROUP BY ALL"""

DEPARTED_CTE = """
departed AS (SELECT DISTINCT customer_id FROM status_current WHERE quarter = 'Q1' AND churn_value = 1)"""

DEPARTED_CUSTOMER_ERASURE_SQL = _with(BRONZE_ROWS_CTE, STATUS_CURRENT_CTE, DEPARTED_CTE) + """
SELECT table_name, ingest_date, count(*) AS rows_before, count(d.customer_id) AS removed,
       count(*) - count(d.customer_id) AS rows_after
FROM bronze_rows b LEFT JOIN departed d ON b.customer_id = d.customer_id
WHERE table_name <> 'population' GROUP BY ALL"""

BRONZE_HISTORY_CLEANUP_SQL = _with(BRONZE_ROWS_CTE, STATUS_CURRENT_CTE, DEPARTED_CTE) + """,
sizes AS (SELECT count(*) AS n, count(*) FILTER (WHERE ingest_date = '2024-07-15') AS again, count(d.customer_id) AS gone
          FROM bronze_rows b LEFT JOIN departed d ON b.customer_id = d.customer_id WHERE table_name = 'services')
SELECT unnest([1, 2, 3, 4, 5]) AS version, unnest(['load', 'append', 'replace', 'erase', 'compact']) AS change,
       unnest([n, n + again, n, n - gone, n - gone]) AS rows, unnest([false, false, false, true, true]) AS readable FROM sizes"""

LAKE_DAILY_PUBLISH_SQL = _with(BRONZE_ROWS_CTE) + """,
days AS (SELECT ingest_date, row_number() OVER (ORDER BY ingest_date) AS version FROM (SELECT DISTINCT ingest_date FROM bronze_rows)),
added AS (SELECT version, t.table_name, d.ingest_date, count(b.table_name) AS rows_added
          FROM days d CROSS JOIN (SELECT DISTINCT table_name FROM bronze_rows) t
          LEFT JOIN bronze_rows b ON b.ingest_date = d.ingest_date AND b.table_name = t.table_name GROUP BY ALL)
SELECT *, sum(rows_added) OVER (PARTITION BY table_name ORDER BY version) AS rows_total FROM added"""

SILVER_LAYER_BUILD_SQL = _with(BRONZE_ROWS_CTE, SERVICES_CURRENT_CTE, STATUS_CURRENT_CTE, DEMOGRAPHICS_CURRENT_CTE,
                               LOCATIONS_CURRENT_CTE, POPULATION_CURRENT_CTE) + ",\nkept_rows AS (" + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, ingest_date, count(*) AS kept FROM {name}_current GROUP BY ALL"
    for name in ("services", "status", "demographics", "locations", "population")) + """)
SELECT table_name, ingest_date, count(*) AS bronze_rows, count(*) FILTER (WHERE rejected) AS rejected,
       count(*) FILTER (WHERE NOT rejected) - coalesce(any_value(kept), 0) AS superseded, coalesce(any_value(kept), 0) AS kept
FROM bronze_rows LEFT JOIN kept_rows USING (table_name, ingest_date) GROUP BY ALL"""

SERVICES_STREAM_LATE_FILES_SQL = _with(SERVICES_RECORDS_CTE, SERVICES_CURRENT_CTE) + f""",
counted AS (SELECT trim(customer_id, ' ') AS id, upper(trim(quarter, ' ')) AS q, count(*) AS records FROM services_bronze
            WHERE _corrupt IS NULL AND coalesce(trim(customer_id, ' '), '') <> '' GROUP BY ALL)
SELECT {SERVICES_COLS}, ingest_date, records, file_path, arrived_at FROM services_current
JOIN counted ON customer_id = id AND quarter IS NOT DISTINCT FROM q LEFT JOIN services_file_arrivals USING (file_path)"""

SERVICES_DAILY_JOB_SQL = _with(SERVICES_RECORDS_CTE) + f"""
SELECT {_clean_cols(SERVICES)}, '2025-12-31' AS ingest_date, CASE WHEN field_count <> 29 THEN line END AS _corrupt
FROM services_records WHERE trim(line, ' ') <> ''"""

CUSTOMER_VALUE_FORECAST_SQL = _CUSTOMERS_CTE + _RISKS_CTE + f""",
curve AS ({_SURVIVAL_SELECT}),
staying AS (
  SELECT customer_id, lower(trim(contract, ' ')) AS contract, tenure_in_months AS tenure, monthly_charge
  FROM customers WHERE tenure_in_months >= 1 AND NOT has_churned
),
at_month AS (
  SELECT s.contract, s.tenure, i, arg_max(c.survival, c.tenure) AS survival
  FROM (SELECT DISTINCT contract, tenure FROM staying) s CROSS JOIN range(0, 13) months(i)
  JOIN curve c ON c.contract IS NOT DISTINCT FROM s.contract AND c.tenure <= s.tenure + i
  GROUP BY ALL
),
expected AS (
  SELECT contract, tenure, sum(survival) FILTER (WHERE i > 0) / max(survival) FILTER (WHERE i = 0) AS expected_months
  FROM at_month GROUP BY ALL
)
SELECT s.*, expected_months, monthly_charge * expected_months AS expected_revenue
FROM staying s JOIN expected e ON e.contract IS NOT DISTINCT FROM s.contract AND e.tenure = s.tenure"""

CHURN_HOTSPOTS_SQL = _with(STATUS_CURRENT_CTE, CHURNED_CTE, LOCATIONS_CURRENT_CTE) + """,
placed AS (
  SELECT customer_id, radians(latitude) AS lat, radians(longitude) AS lon, coalesce(churned, false) AS has_churned
  FROM locations_current LEFT JOIN churned USING (customer_id)
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
near AS (
  SELECT a.customer_id, count(*) AS neighbours, count(*) FILTER (WHERE b.has_churned) AS churned_neighbours
  FROM placed a JOIN placed b ON a.customer_id <> b.customer_id AND b.lat BETWEEN a.lat - 0.0016 AND a.lat + 0.0016
  WHERE 2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 10
  GROUP BY 1
)
SELECT customer_id, coalesce(neighbours, 0) AS neighbours, coalesce(churned_neighbours, 0) AS churned_neighbours,
       churned_neighbours / neighbours AS churn_rate
FROM placed LEFT JOIN near USING (customer_id)"""


def _release_round(length: int) -> str:
    """One round of a release: who is left, and those of them who share the first ``length`` characters with nine others."""
    area = f"left(zip_code, {length})" if length else "CAST(NULL AS VARCHAR)"
    return f""",
counted_{length} AS (
  SELECT *, {area} AS zip, count(*) OVER (PARTITION BY {area}, age_from, gender) AS alike FROM left_{length}
),
left_{length - 1 if length else "over"} AS (SELECT * EXCLUDE (zip, alike) FROM counted_{length} WHERE alike < 10)"""


ANONYMOUS_CUSTOMER_RELEASE_SQL = _CUSTOMERS_CTE + "," + DEMOGRAPHICS_CURRENT_CTE + "," + LOCATIONS_CURRENT_CTE + """,
left_5 AS (
  SELECT l.zip_code, CAST(floor(d.age / 10) * 10 AS BIGINT) AS age_from, lower(trim(d.gender, ' ')) AS gender,
         lower(trim(c.contract, ' ')) AS contract, c.has_churned AS churned
  FROM customers c LEFT JOIN demographics_current d USING (customer_id) LEFT JOIN locations_current l USING (customer_id)
)""" + "".join(_release_round(n) for n in range(5, -1, -1)) + "\nUNION ALL".join(f"""
SELECT {n} AS zip_length, zip, age_from, gender, contract, churned FROM counted_{n} WHERE alike >= 10""" for n in range(5, -1, -1))

CHURN_TRAINING_SET_SQL = _with(SERVICES_RECORDS_CTE, STATUS_CURRENT_CTE, DEMOGRAPHICS_VERSIONS_CTE, LOCATIONS_VERSIONS_CTE) + f""",
scores AS (
  SELECT trim(customer_id, ' ') AS customer_id, upper(trim(quarter, ' ')) AS quarter, ingest_date,
         {rule_sql(INTEGER, "satisfaction_score")} AS score
  FROM status_raw WHERE coalesce(trim(customer_id, ' '), '') <> ''
),
outcomes AS (
  SELECT s.customer_id, s.quarter, s.churn_value = 1 AS churned,
         (SELECT min(o.ingest_date) FROM scores o WHERE o.customer_id = s.customer_id AND o.quarter = s.quarter) AS as_of
  FROM status_current s WHERE s.quarter IN ('Q1', 'Q2', 'Q3', 'Q4') AND s.churn_value IN (0, 1)
),
service AS (
  SELECT o.customer_id, o.quarter, b.contract, b.tenure_in_months, b.monthly_charge
  FROM outcomes o JOIN services_bronze b ON trim(b.customer_id, ' ') = o.customer_id AND b.ingest_date < o.as_of AND b._corrupt IS NULL
  QUALIFY row_number() OVER (PARTITION BY o.customer_id, o.quarter ORDER BY b.ingest_date DESC, file_path DESC, line_no DESC) = 1
),
person AS (
  SELECT o.customer_id, o.quarter, d.age FROM outcomes o JOIN demographics_versions d ON d.customer_id = o.customer_id AND d.ingest_date < o.as_of
  QUALIFY row_number() OVER (PARTITION BY o.customer_id, o.quarter ORDER BY d.ingest_date DESC) = 1
),
address AS (
  SELECT o.customer_id, o.quarter, l.zip_code FROM outcomes o JOIN locations_versions l ON l.customer_id = o.customer_id AND l.ingest_date < o.as_of
  QUALIFY row_number() OVER (PARTITION BY o.customer_id, o.quarter ORDER BY l.ingest_date DESC) = 1
),
satisfied AS (
  SELECT o.customer_id, o.quarter, avg(score) AS satisfaction
  FROM outcomes o JOIN scores s ON s.customer_id = o.customer_id AND s.ingest_date < o.as_of AND s.quarter IN ('Q1', 'Q2', 'Q3') AND s.quarter < o.quarter
  GROUP BY ALL
)
SELECT customer_id, quarter, as_of, churned, contract, tenure_in_months, monthly_charge, age, zip_code, satisfaction
FROM outcomes LEFT JOIN service USING (customer_id, quarter) LEFT JOIN person USING (customer_id, quarter)
LEFT JOIN address USING (customer_id, quarter) LEFT JOIN satisfied USING (customer_id, quarter)"""


def _value_counts_sql(table: TableSpec, source: str) -> list[str]:
    """Rows per month and value of each column that is no key."""
    kept = [c for c in table.columns if c.bronze not in ("customer_id", "id", "zip_code", "lat_long")]
    return [f"""
  SELECT '{table.name}' AS table_name, '{c.bronze}' AS column_name, substr(ingest_date, 1, 7) AS month,
         {'CAST(NULL AS DOUBLE)' if c.bronze_type in ('string', 'boolean') else f'CAST({c.bronze} AS DOUBLE)'} AS number,
         {f'CAST({c.bronze} AS VARCHAR)' if c.bronze_type in ('string', 'boolean') else 'CAST(NULL AS VARCHAR)'} AS text,
         {c.bronze_type in ('string', 'boolean')} AS is_text, count(*) AS n
  FROM {source} WHERE ingest_date IS NOT NULL GROUP BY ALL""" for c in kept]


BRONZE_DRIFT_REPORT_SQL = _with(
    SERVICES_RECORDS_CTE,
    f"\nstatus_b AS ({BRONZE_STATUS_LOAD_SQL})", f"\ndemographics_b AS ({BRONZE_DEMOGRAPHICS_LOAD_SQL})",
    f"\nlocations_b AS ({BRONZE_LOCATIONS_LOAD_SQL})", f"\npopulation_b AS ({BRONZE_POPULATION_LOAD_SQL})",
    "\ncounts AS (" + "\n  UNION ALL".join(
        _value_counts_sql(SERVICES, "services_bronze") + _value_counts_sql(STATUS, "status_b")
        + _value_counts_sql(DEMOGRAPHICS, "demographics_b") + _value_counts_sql(LOCATIONS, "locations_b")
        + _value_counts_sql(POPULATION, "population_b")) + ")") + """,
months AS (
  SELECT table_name, column_name, month, CAST(sum(n) AS BIGINT) AS rows, lag(month) OVER earlier AS previous_month,
         CAST(lag(sum(n)) OVER earlier AS BIGINT) AS previous_rows
  FROM counts GROUP BY table_name, column_name, month WINDOW earlier AS (PARTITION BY table_name, column_name ORDER BY month)
),
shares AS (
  SELECT m.*, c.number, c.text, c.is_text,
         sum(CASE WHEN c.month = m.month THEN c.n / m.rows ELSE -c.n / m.previous_rows END) AS more
  FROM months m JOIN counts c ON c.table_name = m.table_name AND c.column_name = m.column_name AND c.month IN (m.month, m.previous_month)
  WHERE m.previous_month IS NOT NULL GROUP BY ALL
),
steps AS (
  SELECT *, sum(more) OVER (PARTITION BY table_name, column_name, month ORDER BY number NULLS FIRST) AS up_to FROM shares
)
SELECT table_name, month, column_name, previous_month, rows, previous_rows,
       round(CASE WHEN is_text THEN sum(abs(more)) / 2 ELSE max(abs(up_to)) END, 12) AS drift
FROM steps GROUP BY table_name, month, column_name, previous_month, rows, previous_rows, is_text"""

REFERENCE_SQL = {
    "bronze_drift_report": BRONZE_DRIFT_REPORT_SQL,
    "churn_training_set": CHURN_TRAINING_SET_SQL,
    "customer_value_forecast": CUSTOMER_VALUE_FORECAST_SQL,
    "churn_hotspots": CHURN_HOTSPOTS_SQL,
    "anonymous_customer_release": ANONYMOUS_CUSTOMER_RELEASE_SQL,
    "bronze_compaction": BRONZE_COMPACTION_SQL,
    "departed_customer_erasure": DEPARTED_CUSTOMER_ERASURE_SQL,
    "bronze_history_cleanup": BRONZE_HISTORY_CLEANUP_SQL,
    "lake_daily_publish": LAKE_DAILY_PUBLISH_SQL,
    "silver_layer_build": SILVER_LAYER_BUILD_SQL,
    "services_daily_job": SERVICES_DAILY_JOB_SQL,
    "gold_churn_cube": GOLD_CHURN_CUBE_SQL,
    "churn_survival_curve": CHURN_SURVIVAL_CURVE_SQL,
    "addon_bundles": ADDON_BUNDLES_SQL,
    "revenue_restatements": REVENUE_RESTATEMENTS_SQL,
    "bronze_all_tables_load": BRONZE_ALL_TABLES_LOAD_SQL,
    "raw_services_row_count": RAW_SERVICES_ROW_COUNT_SQL,
    "landing_scan_one_date": LANDING_SCAN_ONE_DATE_SQL,
    "typed_services_scan": TYPED_SERVICES_SCAN_SQL,
    "permissive_services_scan": PERMISSIVE_SERVICES_SCAN_SQL,
    "landing_file_inventory": LANDING_FILE_INVENTORY_SQL,
    "corrupt_line_quarantine": CORRUPT_LINE_QUARANTINE_SQL,
    "invalid_date_quarantine": INVALID_DATE_QUARANTINE_SQL,
    "raw_rows_by_date": RAW_ROWS_BY_DATE_SQL,
    "distinct_contract_values": DISTINCT_CONTRACT_VALUES_SQL,
    "distinct_internet_types": DISTINCT_INTERNET_TYPES_SQL,
    "preview_bronze_services": PREVIEW_BRONZE_SERVICES_SQL,
    "flag_token_profile": FLAG_TOKEN_PROFILE_SQL,
    "decimal_parse_failures": DECIMAL_PARSE_FAILURES_SQL,
    "integer_parse_failures": INTEGER_PARSE_FAILURES_SQL,
    "bronze_null_profile": BRONZE_NULL_PROFILE_SQL,
    "bronze_numeric_summary": BRONZE_NUMERIC_SUMMARY_SQL,
    "repeated_line_report": REPEATED_LINE_REPORT_SQL,
    "resent_file_report": RESENT_FILE_REPORT_SQL,
    "late_rows_by_quarter": LATE_ROWS_BY_QUARTER_SQL,
    "top_customers_by_lines": TOP_CUSTOMERS_BY_LINES_SQL,
    "status_label_conflicts": STATUS_LABEL_CONFLICTS_SQL,
    "services_current_by_quarter": SERVICES_CURRENT_BY_QUARTER_SQL,
    "status_current_by_quarter": STATUS_CURRENT_BY_QUARTER_SQL,
    "demographics_current": DEMOGRAPHICS_CURRENT_SQL,
    "locations_current": LOCATIONS_CURRENT_SQL,
    "location_history": LOCATION_HISTORY_SQL,
    "population_current": POPULATION_CURRENT_SQL,
    "customer_360": CUSTOMER_360_SQL,
    "orphan_customer_ids": ORPHAN_CUSTOMER_IDS_SQL,
    "churn_rate_by_quarter": CHURN_RATE_BY_QUARTER_SQL,
    "churn_rate_by_contract": CHURN_RATE_BY_CONTRACT_SQL,
    "churn_rate_by_internet_type": CHURN_RATE_BY_INTERNET_TYPE_SQL,
    "churn_by_tenure_band": CHURN_BY_TENURE_BAND_SQL,
    "churn_by_age_group": CHURN_BY_AGE_GROUP_SQL,
    "revenue_by_quarter": REVENUE_BY_QUARTER_SQL,
    "satisfaction_distribution": SATISFACTION_DISTRIBUTION_SQL,
    "top_churn_reasons": TOP_CHURN_REASONS_SQL,
    "churn_score_calibration": CHURN_SCORE_CALIBRATION_SQL,
    "cltv_category_mismatch": CLTV_CATEGORY_MISMATCH_SQL,
    "customers_per_city": CUSTOMERS_PER_CITY_SQL,
    "zip_penetration": ZIP_PENETRATION_SQL,
    "unmatched_zip_codes": UNMATCHED_ZIP_CODES_SQL,
    "lat_long_mismatch": LAT_LONG_MISMATCH_SQL,
    "contract_changes": CONTRACT_CHANGES_SQL,
    "charges_consistency": CHARGES_CONSISTENCY_SQL,
    "service_adoption_by_quarter": SERVICE_ADOPTION_BY_QUARTER_SQL,
    "referral_summary": REFERRAL_SUMMARY_SQL,
    "payment_method_mix": PAYMENT_METHOD_MIX_SQL,
    "bronze_column_profile": BRONZE_COLUMN_PROFILE_SQL,
    "quarter_coverage_gaps": QUARTER_COVERAGE_GAPS_SQL,
    "services_bind_by_header": SERVICES_BIND_BY_HEADER_SQL,
    "bronze_reconciliation": BRONZE_RECONCILIATION_SQL,
    "monthly_charge_by_quarter_wide": MONTHLY_CHARGE_BY_QUARTER_WIDE_SQL,
    "status_transitions": STATUS_TRANSITIONS_SQL,
    "churned_revenue_loss": CHURNED_REVENUE_LOSS_SQL,
    "demographics_corrections": DEMOGRAPHICS_CORRECTIONS_SQL,
    "population_revisions": POPULATION_REVISIONS_SQL,
}
