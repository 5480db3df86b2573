"""Current tables: one row per key from the bronze deliveries, newest delivery winning.

Every current table is a partially aggregated ``max(struct(order, row))`` per
key (see :mod:`bronzeline.operators.latest`), so duplicated and conflicting
deliveries collapse map-side and a hot key never lands whole in one task.
Histories then order the few versions of one key with a window.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bronzeline.functions import rules
from bronzeline.operators.bronze import LINEAGE, services_bronze, table_bronze
from bronzeline.operators.cleaning import clean_by_spec
from bronzeline.operators.latest import latest_by_key, text_struct
from bronzeline.session import new_dir
from bronzeline.sinks.merge import read_keyed, upsert_by_key
from bronzeline.sources.landing import read_raw, services_fields, services_lines, split_services
from bronzeline.specs import (
    CORRUPT,
    DEMOGRAPHICS,
    INGEST_DATE,
    LOCATIONS,
    POPULATION,
    SERVICES,
    SERVICES_FIELDS,
    STATUS,
    TableSpec,
)

SERVICES_COLUMNS = SERVICES.bronze_names + [INGEST_DATE]


def services_with_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Bronze services rows of valid dates with their source file and line number."""
    return services_bronze(split_services(services_lines(spark, root)), lineage=True)


def newest_services_lines(lines: DataFrame, counted: str | None = None, keys: list[tuple[str, F.Column]] | None = None,
                          first: list[F.Column] | None = None, fields: list[str] | None = None) -> DataFrame:
    """The newest line per (trimmed customer id, trimmed upper-cased quarter) among well-formed ones of valid dates with an id.

    The greatest ingest_date wins; ties go to the greatest source file_path, then line_no.  ``counted`` names a column
    for the number of such lines of the key.  Other ``keys`` may be given, and values that count before the date (``first``).
    Where a few ``fields`` of the record are enough, their texts are carried in place of the line.
    """
    keys = keys or status_keys()
    return latest_by_key(
        split_services(lines).where("date_valid"), keys=keys, order=[*(first or []), INGEST_DATE, *LINEAGE],
        columns=[*[k for k, _ in keys], INGEST_DATE, *LINEAGE, *(["line"] if fields is None else fields)],
        only=(F.col("field_count") == SERVICES_FIELDS) & rules.non_empty_id("customer_id"), counted=counted)


def cleaned_services(newest: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The bronze values of :func:`newest_services_lines` with their normalised keys, ``ingest_date`` and ``keep``.

    Without their lines, they are those of the fields that ``newest`` holds.
    """
    if "line" in newest.columns:
        newest, table = newest.select(INGEST_DATE, *keep, services_fields().alias("f")).select("f.*", INGEST_DATE, *keep), SERVICES
    else:
        table = replace(SERVICES, columns=tuple(c for c in SERVICES.columns if c.bronze in newest.columns))
    return clean_by_spec(newest, table, keep=keep).withColumns(dict(status_keys()))


def current_services(lines: DataFrame, lineage: bool = False, fields: list[str] | None = None) -> DataFrame:
    """The newest services row per customer and quarter, with its file_path and line_no if ``lineage``.

    Lines compete as text, and only winners are cleaned.  With ``fields``, rows have only their keys, these columns and ``ingest_date``.
    """
    return cleaned_services(newest_services_lines(lines, fields=fields), keep=LINEAGE if lineage else ())


def services_current_by_quarter(spark: SparkSession, root: str, fields: list[str] | None = None) -> DataFrame:
    return current_services(services_lines(spark, root), fields=fields)


def latest_services(lines: DataFrame) -> DataFrame:
    """Per customer, its current services row of the greatest quarter (text order, NULL lowest).

    One aggregate finds a customer's line among all its quarters, so only that line is moved and cleaned.
    """
    return cleaned_services(newest_services_lines(lines, keys=customer_key(), first=[rules.quarter_key("quarter")]))


def _current(raw: DataFrame, table: TableSpec, keys: list[tuple[str, F.Column]]) -> DataFrame:
    """The newest row of each key; ties go to the greatest raw fields, so rows compete as text and only winners are cleaned."""
    raw_cols = table.bronze_names + [INGEST_DATE]
    rows = raw.select(*[F.col(c).cast("string").alias(c) for c in raw_cols]).where(rules.non_empty_id("customer_id"))
    newest = latest_by_key(rows, keys=keys, order=[INGEST_DATE, *table.bronze_names], columns=raw_cols)
    return clean_by_spec(newest, table)


def keyed_rows(raw: DataFrame, table: TableSpec, keys: list[tuple[str, F.Column]]) -> DataFrame:
    """Cleaned rows with an id, keys normalised, plus ``_raw``: the raw fields as text for tie-breaks."""
    return cleaned_current(keyed_raw(raw, table, keys), table, keep=("_raw",))


def keyed_raw(raw: DataFrame, table: TableSpec, keys: list[tuple[str, F.Column]]) -> DataFrame:
    """Rows with an id as their normalised keys, ``ingest_date`` and ``_raw``: all raw fields as text."""
    raw_cols = table.bronze_names + [INGEST_DATE]
    rows = raw.where(rules.non_empty_id("customer_id"))
    return rows.select(*[e.alias(k) for k, e in keys], F.col(INGEST_DATE), text_struct(raw_cols).alias("_raw"))


def cleaned_current(stored: DataFrame, table: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """The bronze columns of :func:`keyed_raw` rows, with their normalised keys."""
    given = [c for c in stored.columns if c != "_raw"]
    fields = [F.col(c) if c in given else F.col("_raw")[c].alias(c) for c in table.bronze_names]
    return clean_by_spec(stored.select(*fields, INGEST_DATE, *keep), table, keep=keep)


def upsert_raw(spark: SparkSession, target: str, keyed: DataFrame, keys: list[str]) -> None:
    """Merge rows of :func:`keyed_raw` into a stored table of such rows.

    Per key the greatest (ingest_date, raw fields) wins.  Only raw fields are moved and stored, and readers clean them.
    """
    columns = [*keys, INGEST_DATE, "_raw"]
    incoming = latest_by_key(keyed, keys=[(k, F.col(k)) for k in keys], order=[INGEST_DATE, "_raw"], columns=columns)
    upsert_by_key(spark, target, incoming, keys, [INGEST_DATE, "_raw"], columns, reduced=True)


def read_upserted(spark: SparkSession, target: str, table: TableSpec, keys: list[str]) -> DataFrame:
    """The stored rows of :func:`upsert_raw` in the table's bronze columns."""
    return cleaned_current(read_keyed(spark, target, [*keys, INGEST_DATE, "_raw"]), table)


def upsert_table_current(spark: SparkSession, raw: DataFrame, table: TableSpec, keys: list[tuple[str, F.Column]],
                         target: str | None = None) -> DataFrame:
    """Upsert a dataset's rows into its current table and return the stored rows.

    Incoming rows are first reduced to one winner per key, then merged with
    the stored rows of the key buckets they touch; the stored table keeps each
    winner's raw fields, so later deliveries are judged by the same rule.
    """
    target = target or new_dir(spark, f"{table.name}_current")
    names = [k for k, _ in keys]
    upsert_raw(spark, target, keyed_raw(raw, table, keys), names)
    return read_upserted(spark, target, table, names)


def status_keys() -> list[tuple[str, F.Column]]:
    """Services and status key: trimmed customer id and trimmed, upper-cased quarter."""
    return [("customer_id", F.trim("customer_id")), ("quarter", rules.quarter_key("quarter"))]


def customer_key() -> list[tuple[str, F.Column]]:
    return [("customer_id", F.trim("customer_id"))]


def status_current_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert status rows into the current status table keyed by customer and quarter."""
    return upsert_table_current(spark, read_raw(spark, root, STATUS), STATUS, status_keys(), target)


def demographics_current_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert demographic deliveries into the current demographics table keyed by customer."""
    return upsert_table_current(spark, read_raw(spark, root, DEMOGRAPHICS), DEMOGRAPHICS, customer_key(), target)


def locations_current_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert location deliveries into the current locations table keyed by customer."""
    return upsert_table_current(spark, read_raw(spark, root, LOCATIONS), LOCATIONS, customer_key(), target)


def current_status(raw: DataFrame) -> DataFrame:
    """One status row per (trimmed id, trimmed upper-cased quarter)."""
    return _current(raw, STATUS, [("customer_id", F.trim("customer_id")),
                                  ("quarter", rules.quarter_key("quarter"))])


def current_demographics(raw: DataFrame) -> DataFrame:
    """One demographics row per trimmed id; a NULL in the winner stays NULL."""
    return _current(raw, DEMOGRAPHICS, [("customer_id", F.trim("customer_id"))])


def current_locations(raw: DataFrame) -> DataFrame:
    """One address per trimmed id."""
    return _current(raw, LOCATIONS, [("customer_id", F.trim("customer_id"))])


def current_population(raw: DataFrame) -> DataFrame:
    """One population figure per zip code (exact text).

    Greatest ingest_date wins, then greatest population (NULL lowest); rows
    still tied are broken by the greatest id, so the choice is deterministic.
    """
    bronze = table_bronze(raw, POPULATION).where(F.col("zip_code").isNotNull())
    return latest_by_key(bronze, keys=[("zip_code", F.col("zip_code"))],
                         order=[F.col(INGEST_DATE), F.col("population"), F.col("id")],
                         columns=["zip_code", "id", "population", INGEST_DATE])


def status_current_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return current_status(read_raw(spark, root, STATUS))


def demographics_current(spark: SparkSession, root: str) -> DataFrame:
    return current_demographics(read_raw(spark, root, DEMOGRAPHICS))


def locations_current(spark: SparkSession, root: str) -> DataFrame:
    return current_locations(read_raw(spark, root, LOCATIONS))


def population_current(spark: SparkSession, root: str) -> DataFrame:
    return current_population(read_raw(spark, root, POPULATION))


def services_current_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert the current services rows into a current table keyed by customer and quarter.

    The stored table keeps each row's source file and line, so a later delivery
    replaces a stored row only when it wins the same ordering.
    """
    target = target or new_dir(spark, "services_current")
    columns = SERVICES_COLUMNS + list(LINEAGE)
    incoming = current_services(services_lines(spark, root), lineage=True)
    upsert_by_key(spark, target, incoming, ["customer_id", "quarter"], [INGEST_DATE, *LINEAGE], columns,
                  reduced=True)
    return read_keyed(spark, target, SERVICES_COLUMNS)


def versions_per_date(raw: DataFrame, table: TableSpec) -> DataFrame:
    """Per trimmed customer id and ingest_date, the row chosen as the current row among that date's rows."""
    return _current(raw, table, [("customer_id", F.trim("customer_id")), (INGEST_DATE, F.col(INGEST_DATE))])


def location_history(spark: SparkSession, root: str) -> DataFrame:
    """Address history per customer with validity intervals.

    A version equal in (zip_code, city, state, country) to the previous kept
    one is dropped; valid_to is the next kept version's date.
    """
    v = versions_per_date(read_raw(spark, root, LOCATIONS), LOCATIONS)
    w = Window.partitionBy("customer_id").orderBy(INGEST_DATE)
    addr = ["zip_code", "city", "state", "country"]
    same = F.lit(True)
    for c in addr:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag(INGEST_DATE).over(w).isNull()
    kept = v.withColumn("_keep", first | ~same).where(F.col("_keep"))
    nxt = F.lead(INGEST_DATE).over(w)
    return kept.select("customer_id", *addr, F.col(INGEST_DATE).alias("valid_from"),
                       nxt.alias("valid_to"), nxt.isNull().alias("is_current"))


DEMOGRAPHIC_FIELDS = ["gender", "age", "senior_citizen", "married", "dependents", "number_of_dependents"]


def demographics_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose demographic record changed between deliveries, with the changed fields in table order."""
    v = versions_per_date(read_raw(spark, root, DEMOGRAPHICS), DEMOGRAPHICS)
    w = Window.partitionBy("customer_id").orderBy(INGEST_DATE)
    diffs = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(c)) for c in DEMOGRAPHIC_FIELDS]
    out = v.select("customer_id", INGEST_DATE, F.lag(INGEST_DATE).over(w).alias("_prev"),
                   F.concat_ws(",", *diffs).alias("changed_columns"))
    return out.where(F.col("_prev").isNotNull() & (F.col("changed_columns") != "")).drop("_prev")


def population_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Zip codes whose population figure changed from one delivery date to the next."""
    bronze = table_bronze(read_raw(spark, root, POPULATION), POPULATION).where(F.col("zip_code").isNotNull())
    per_date = bronze.groupBy("zip_code", INGEST_DATE).agg(
        F.max(F.struct(F.col("population").alias("p"))).getField("p").alias("population"))
    w = Window.partitionBy("zip_code").orderBy(INGEST_DATE)
    out = per_date.select("zip_code", INGEST_DATE, F.lag("population").over(w).alias("previous_population"),
                          "population", F.lag(INGEST_DATE).over(w).alias("_prev"))
    return (out.where(F.col("_prev").isNotNull() & ~F.col("population").eqNullSafe(F.col("previous_population")))
            .drop("_prev"))


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """One row per current (customer, quarter) of services with status, demographics, address and zip population.

    Current tables have one row per key, so every join is one-to-one or
    many-to-one; the zip population table is small and fixed in size, so its
    join is left to Spark's size-checked broadcast.
    """
    svc = services_current_by_quarter(spark, root).select("customer_id", "quarter", "contract", "monthly_charge")
    st = status_current_by_quarter(spark, root).select("customer_id", "quarter", "churn_value",
                                                       "satisfaction_score", "customer_status")
    demo = demographics_current(spark, root).select("customer_id", "age", "gender")
    loc = locations_current(spark, root).select("customer_id", "zip_code", "city")
    pop = population_current(spark, root).select("zip_code", "population")
    return (svc.join(st, ["customer_id", "quarter"], "left")
            .join(demo, "customer_id", "left")
            .join(loc, "customer_id", "left")
            .join(pop, "zip_code", "left")
            .select("customer_id", "quarter", "contract", "monthly_charge", "churn_value", "satisfaction_score",
                    "customer_status", "age", "gender", "zip_code", "city", "population"))


def orphan_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids present in some of services, status, demographics and locations but not all."""
    svc = services_with_lineage(spark, root).where(F.col(CORRUPT).isNull()).select("customer_id")
    sources = [("in_services", svc)] + [(f"in_{t.name}", read_raw(spark, root, t).select("customer_id"))
                                        for t in (STATUS, DEMOGRAPHICS, LOCATIONS)]
    names = [n for n, _ in sources]
    tagged = None
    for n, df in sources:
        part = (df.select(F.trim("customer_id").alias("customer_id")).where(rules.non_empty_id("customer_id"))
                .select("customer_id", *[F.lit(m == n).alias(m) for m in names]))
        tagged = part if tagged is None else tagged.unionByName(part)
    present = tagged.groupBy("customer_id").agg(*[F.max(n).alias(n) for n in names])
    all_in = F.lit(True)
    for n in names:
        all_in = all_in & F.col(n)
    return present.where(~all_in)


