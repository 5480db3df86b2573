"""Reports over the raw landing data, before or beside the bronze load.

They read the landing tables of ``root`` and work on raw lines or raw text
fields, so each one shows what the bronze rules would keep, change or lose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeline.functions import rules
from bronzeline.operators.cleaning import clean_by_spec
from bronzeline.operators.profiling import melt, row_count
from bronzeline.plans.bronze import QUARANTINE_DDL, invalid_date_lines
from bronzeline.session import new_dir
from bronzeline.sinks.writes import read_table
from bronzeline.sources.landing import (
    read_raw,
    services_lines,
    split_services,
    well_formed,
    with_folder,
)
from bronzeline.specs import (
    BOM,
    CORRUPT,
    CUSTOMER_ID_ALIAS,
    DECIMAL,
    DEMOGRAPHICS,
    FLAG,
    INGEST_DATE,
    INTEGER,
    LOCATIONS,
    POPULATION,
    SERVICES,
    SERVICES_FIELDS,
    SERVICES_HEADER,
    STATUS,
    TableSpec,
)

RAW_TEXT_COLUMNS = SERVICES.bronze_names


def landing_records(spark: SparkSession, root: str) -> DataFrame:
    return split_services(services_lines(spark, root))


def permissive_services_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every services data line as 29 text fields, with the raw line of malformed ones in ``_corrupt``."""
    rec = landing_records(spark, root)
    return rec.select(*RAW_TEXT_COLUMNS,
                      F.when(F.col("field_count") != SERVICES_FIELDS, F.col("line")).alias(CORRUPT),
                      "file_path", "line_no")


def typed_services_scan(spark: SparkSession, root: str) -> DataFrame:
    """Services data lines read straight into the declared types, without cleaning.

    Declared int and double fields keep a value only when the whole text is a
    plain number of that type, so every decimal-comma value is NULL.
    """
    rec = landing_records(spark, root)
    out = []
    for c in SERVICES.columns:
        if c.rule == INTEGER:
            out.append(rules.typed_int(c.bronze).alias(c.bronze))
        elif c.rule == DECIMAL:
            out.append(rules.typed_double(c.bronze).alias(c.bronze))
        else:
            out.append(F.col(c.bronze))
    return rec.select(*out, INGEST_DATE)


def landing_scan_one_date(spark: SparkSession, root: str, batch_date: str = "2024-07-15",
                          folder: str = "raw/telco/services") -> DataFrame:
    """One batch date's services records as raw text fields, with the folder date as a column.

    The path prefix reaches the scan, which skips the row groups of other folders.
    """
    lines = services_lines(spark, root).where(F.col("file_path").startswith(f"{folder}/{INGEST_DATE}={batch_date}/"))
    rec = split_services(lines).where(F.col(INGEST_DATE) == F.lit(batch_date))
    return rec.select(*RAW_TEXT_COLUMNS, INGEST_DATE)


def landing_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered services file: folder date, its validity, data lines and header checks."""
    lines = services_lines(spark, root)
    per_file = lines.groupBy("file_path").agg(
        F.count_if(F.col("line_no") > 1).alias("data_lines"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_header"))
    header = F.col("_header")
    no_bom = F.when(header.startswith(BOM), F.expr(f"substring(_header, {len(BOM) + 1})")).otherwise(header)
    return with_folder(per_file).select(
        "file_path",
        F.col(INGEST_DATE).alias("folder_date"),
        "date_valid",
        "data_lines",
        F.coalesce(header.startswith(BOM), F.lit(False)).alias("has_bom"),
        F.coalesce(no_bom == F.lit(SERVICES_HEADER), F.lit(False)).alias("header_ok"),
        F.coalesce(F.when(header.isNotNull(), F.size(F.split(header, ";", -1))), F.lit(0)).alias("header_fields"),
    )


def corrupt_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of every folder whose field count is not 29 (a quoted ';' does not split)."""
    data = services_lines(spark, root).where(F.col("line_no") > 1)
    return (data.withColumn("field_count", rules.csv_field_count("line"))
            .where(F.col("field_count") != SERVICES_FIELDS)
            .select("file_path", "line_no", "line", "field_count"))


def corrupt_line_quarantine(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write malformed services lines to a quarantine table apart from bronze and return it."""
    target = target or new_dir(spark, "services_corrupt_quarantine")
    corrupt_lines(spark, root).write.mode("append").parquet(target)
    return read_table(spark, target, "file_path string, line_no int, line string, field_count int")


def invalid_date_quarantine(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Set aside every line of files whose folder value is not a real date, and return them."""
    target = target or new_dir(spark, "services_invalid_dates")
    invalid_date_lines(services_lines(spark, root)).write.mode("append").parquet(target)
    return read_table(spark, target, QUARANTINE_DDL)


def raw_rows_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per dataset and batch date; services count data lines per folder value."""
    svc = (with_folder(services_lines(spark, root).where(F.col("line_no") > 1))
           .groupBy(INGEST_DATE).agg(F.count(F.lit(1)).alias("rows"))
           .select(F.lit("services").alias("table_name"), INGEST_DATE, "rows"))
    parts = [svc]
    for t in (STATUS, DEMOGRAPHICS, LOCATIONS, POPULATION):
        parts.append(read_raw(spark, root, t).groupBy(INGEST_DATE).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(t.name).alias("table_name"), INGEST_DATE, "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Data lines whose exact text occurs at least twice within the same file."""
    data = services_lines(spark, root).where(F.col("line_no") > 1)
    return (data.groupBy("file_path", "line")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
            .where(F.col("copies") >= 2)
            .select("file_path", "line", "copies", "first_line_no"))


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count and an order-sensitive 128-bit content fingerprint.

    The fingerprint sums two independent 64-bit hashes of (line_no, line) as
    exact decimals, so equal files always match and unequal files collide only
    with negligible probability; candidates are then checked line by line.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.hash(F.col("line"), F.col("line_no")).cast("decimal(38,0)") * F.lit(4294967296) + \
        F.hash(F.col("line_no"), F.lit("s"), F.col("line")).cast("decimal(38,0)")
    return lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"),
                                          F.sum(h1).alias("fp1"), F.sum(h2).alias("fp2"))


def resent_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Files that repeat, line for line, a file delivered under an earlier folder date.

    Files are grouped by fingerprint; each file is compared with its group's
    original (smallest folder value, then path) only, never with all pairs.
    The comparison is exact: every line of the file must match the original's
    line at the same line number.
    """
    lines = services_lines(spark, root)
    fps = with_folder(file_fingerprints(lines)).select("file_path", "lines", "fp1", "fp2",
                                                       F.col(INGEST_DATE).alias("folder"))
    first = fps.groupBy("lines", "fp1", "fp2").agg(
        F.min(F.struct("folder", "file_path")).alias("orig"))
    cand = (fps.join(first, ["lines", "fp1", "fp2"])
            .where(F.col("orig.folder") < F.col("folder"))
            .select("file_path", F.col("orig.file_path").alias("original_path"), "lines"))
    # Only candidate files and their originals are compared; both sides are
    # reduced by a semi-join against the (small) candidate list first.
    mine = lines.join(cand.select("file_path"), "file_path", "left_semi")
    originals = cand.select(F.col("original_path").alias("file_path")).distinct()
    theirs = (lines.join(originals, "file_path", "left_semi")
              .select(F.col("file_path").alias("original_path"), "line_no", F.col("line").alias("orig_line")))
    checked = (cand.join(mine, "file_path")
               .join(theirs, ["original_path", "line_no"])
               .where(F.col("line") == F.col("orig_line"))
               .groupBy("file_path", "original_path", "lines")
               .agg(F.count(F.lit(1)).alias("_same")))
    return checked.where(F.col("_same") == F.col("lines")).select("file_path", "original_path", "lines")


# Month and day on which each quarter ends.
QUARTER_ENDS = {"Q1": (3, 31), "Q2": (6, 30), "Q3": (9, 30), "Q4": (12, 31)}


def late_rows_by_quarter(spark: SparkSession, root: str, late_after_days: int = 45) -> DataFrame:
    """Per quarter: well-formed records, how many arrived more than 45 days after it ended, and the largest lag.

    The quarter's end is taken in the latest year for which it lies before the folder date.
    """
    rec = well_formed(landing_records(spark, root)).where(F.col("date_valid"))
    rec = rec.withColumn("q", rules.quarter_key("quarter"))
    folder = F.to_date(F.col(INGEST_DATE), "yyyy-MM-dd")
    month = F.coalesce(*[F.when(F.col("q") == k, F.lit(m)) for k, (m, _) in QUARTER_ENDS.items()])
    day = F.coalesce(*[F.when(F.col("q") == k, F.lit(d)) for k, (_, d) in QUARTER_ENDS.items()])
    same_year = F.make_date(F.year(folder), month, day)
    end = F.when(same_year < folder, same_year).otherwise(F.make_date(F.year(folder) - 1, month, day))
    lagged = rec.withColumn("lag_days", F.datediff(folder, end))
    # Quarters other than Q1..Q4 are dropped after the aggregate, so the parsed
    # quarter is not re-parsed by a filter pushed below the projection.
    return (lagged.groupBy(F.col("q").alias("quarter"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("lag_days") > late_after_days).alias("late"),
                 F.max("lag_days").cast("int").alias("max_lag_days"),
                 F.max(F.col("q").isin(*QUARTER_ENDS)).alias("_known"))
            .where(F.col("_known")).drop("_known"))


def top_customers_by_lines(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` customer ids with most services records, and their share of all records with an id.

    The count is a partially aggregated group-by, so the reseller account's
    lines are combined map-side; the share divides by a scalar subquery total.
    Groups without an id are dropped after the aggregate (a filter on the
    parsed id before it would be pushed below the parse and parse twice).
    """
    rec = landing_records(spark, root).select(F.trim("customer_id").alias("customer_id"))
    counts = (rec.groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("lines"), F.max(rules.non_empty_id("customer_id")).alias("_has_id"))
              .where(F.col("_has_id")).drop("_has_id"))
    total = counts.select(F.sum("lines")).scalar()
    top = counts.orderBy(F.col("lines").desc(), F.col("customer_id").asc()).limit(n)
    return top.select("customer_id", "lines", (F.col("lines") / total).alias("share"))


def flag_token_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per services flag column and raw token (exact text, NULL included): records and the boolean it becomes."""
    rec = well_formed(landing_records(spark, root))
    flags = SERVICES.names_with_rule(FLAG)
    tokens = melt(rec, [], flags, value="raw_token")
    return (tokens.groupBy("column_name", "raw_token").agg(F.count(F.lit(1)).alias("rows"))
            .select("column_name", "raw_token", "rows", rules.flag("raw_token").alias("as_flag")))


def decimal_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-NULL raw decimal texts the bronze decimal rule turns into NULL, per services column."""
    rec = well_formed(landing_records(spark, root))
    vals = melt(rec, [], SERVICES.names_with_rule(DECIMAL), value="raw_value")
    bad = vals.where(F.col("raw_value").isNotNull() & rules.decimal("raw_value").isNull())
    return bad.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def integer_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL raw integer texts the bronze integer rule turns into NULL, across the typed tables."""
    sources: list[tuple[str, DataFrame, TableSpec]] = [
        ("services", well_formed(landing_records(spark, root)), SERVICES),
        ("status", read_raw(spark, root, STATUS), STATUS),
        ("demographics", read_raw(spark, root, DEMOGRAPHICS), DEMOGRAPHICS),
        ("population", read_raw(spark, root, POPULATION), POPULATION),
    ]
    out = None
    for name, df, t in sources:
        vals = melt(df, [], t.names_with_rule(INTEGER), value="raw_value")
        bad = (vals.where(F.col("raw_value").isNotNull() & rules.integer("raw_value").isNull())
               .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(name).alias("table_name"), "column_name", "raw_value", "rows"))
        out = bad if out is None else out.unionByName(bad)
    return out


def bronze_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per folder value: validity, raw data lines, bronze rows, malformed rows, files and header-only files."""
    lines = services_lines(spark, root)
    per_file = lines.groupBy("file_path").agg(
        F.count_if(F.col("line_no") > 1).alias("data"),
        F.count_if((F.col("line_no") > 1) &
                   (rules.csv_field_count("line") != SERVICES_FIELDS)).alias("bad"))
    per_folder = with_folder(per_file).groupBy(INGEST_DATE, "date_valid").agg(
        F.sum("data").alias("raw_lines"), F.sum("bad").alias("_bad"),
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("data") == 0).alias("header_only_files"))
    valid = F.col("date_valid")
    return per_folder.select(
        INGEST_DATE, "date_valid", F.col("raw_lines").cast("bigint").alias("raw_lines"),
        F.when(valid, F.col("raw_lines")).otherwise(0).cast("bigint").alias("bronze_rows"),
        F.when(valid, F.col("_bad")).otherwise(0).cast("bigint").alias("corrupt_rows"),
        "files", "header_only_files")


def approx_distinct_customers_by_date(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per valid batch date: records with an id and a HyperLogLog++ estimate of distinct ids.

    Records without an id are excluded inside the aggregates rather than by a
    filter, so the line is parsed once.
    """
    rec = landing_records(spark, root).where(F.col("date_valid"))
    ids = rec.select(INGEST_DATE, F.trim("customer_id").alias("id"))
    has_id = rules.non_empty_id("id")
    out = ids.groupBy(INGEST_DATE).agg(
        F.count_if(has_id).alias("exact_rows"),
        F.approx_count_distinct(F.when(has_id, F.col("id")), rsd).cast("double").alias("approx_customers"))
    return out.where(F.col("exact_rows") > 0)


def services_bind_by_header(spark: SparkSession, root: str) -> DataFrame:
    """Load services lines binding each file's fields by its own header names.

    A file's header (byte-order mark dropped, 'Customer ID' read as
    'CustomerID') says which expected column each position holds; positions
    with other names are ignored and expected columns it lacks are NULL, so
    older 28-field exports keep every column in place.  ``_corrupt`` is the raw
    line when its field count differs from its own header's.  Data lines are
    parsed once, as wide as the widest header of the batch; the header table
    has one row per file and is joined on ``file_path``.
    """
    lines = services_lines(spark, root)
    headers = (services_lines(spark, root).where(F.col("line_no") == 1)
               .select("file_path", F.regexp_replace(F.col("line"), f"^{BOM}", "").alias("h"))
               .select("file_path", F.transform(F.split("h", ";", -1), lambda x: F.when(
                   x == CUSTOMER_ID_ALIAS, F.lit(SERVICES.columns[0].raw)).otherwise(x)).alias("names"))
               .dropDuplicates(["file_path"]))
    width = headers.agg(F.max(F.size("names"))).first()[0] or 0
    # Where each expected column sits in a file's own header: computed once per file, not per line.
    positions = headers.select("file_path", F.size("names").alias("header_fields"),
                               *[F.array_position("names", F.lit(c.raw)).cast("int").alias(f"_p{i}")
                                 for i, c in enumerate(SERVICES.columns)])
    wide = ", ".join(f"f{i} string" for i in range(max(width, 1)))
    data = with_folder(lines.where(F.col("line_no") > 1)).where(F.col("date_valid"))
    parsed = data.select("file_path", "line", INGEST_DATE, rules.csv_field_count("line").alias("field_count"),
                         F.from_csv("line", wide, {"sep": ";", "quote": '"', "mode": "PERMISSIVE"}).alias("p"))
    parsed = parsed.select("file_path", "line", INGEST_DATE, "field_count",
                           F.array(*[F.col(f"p.f{i}") for i in range(max(width, 1))]).alias("fields"))
    joined = parsed.join(positions, "file_path", "left")
    bound = joined.select(
        *[F.when(F.col(f"_p{i}") > 0, F.get("fields", F.col(f"_p{i}") - 1)).alias(c.bronze)
          for i, c in enumerate(SERVICES.columns)],
        INGEST_DATE,
        F.when(F.col("field_count") != F.coalesce(F.col("header_fields"), F.lit(-1)), F.col("line")).alias(CORRUPT))
    return clean_by_spec(bound, SERVICES, keep=(CORRUPT,))


def raw_services_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of the raw services landing, every folder and file, headers excluded."""
    return row_count(services_lines(spark, root).where(F.col("line_no") > 1))


def status_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Raw status rows whose churn label, churn value and customer status disagree (a NULL disagrees)."""
    st = read_raw(spark, root, STATUS)
    label = rules.flag("churn_label")
    value = rules.integer("churn_value")
    status = rules.normalised_text("customer_status")
    churned = label & (value == 1) & (status == "churned")
    stayed = ~label & (value == 0) & (status != "churned")
    agree = F.coalesce(churned | stayed, F.lit(False))
    return st.where(~agree).select("customer_id", "quarter", INGEST_DATE, "churn_label", "churn_value",
                                   "customer_status")
