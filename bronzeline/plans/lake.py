"""Jobs on bronze tables that share one log of changes (see :mod:`bronzeline.sinks.lake`).

Each job writes all it needs first and then publishes one version, so that readers see
the tables as before or as after, never in between.  A job that stops is simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bronzeline.operators.bronze import services_bronze_from_lines, table_bronze
from bronzeline.plans.bronze import invalid_date_lines
from bronzeline.session import new_dir
from bronzeline.sinks.lake import Lake, Part
from bronzeline.sources.landing import SERVICES_CSV_OPTIONS, read_raw, services_lines, with_folder
from bronzeline.specs import ALL_TABLES, DEMOGRAPHICS, INGEST_DATE, LOCATIONS, SERVICES, STATUS, TableSpec

QUARANTINE = "services_invalid_dates"
QUARANTINE_DDL = f"file_path string, line_no int, line string, {INGEST_DATE} string"
BRONZE_DDL = {t.name: t.bronze_ddl(with_corrupt=t is SERVICES) for t in ALL_TABLES} | {QUARANTINE: QUARANTINE_DDL}
CUSTOMER_TABLES = tuple(t.name for t in (SERVICES, STATUS, DEMOGRAPHICS, LOCATIONS))


def read_lake(lake: Lake, table: str, version: int | None = None, parts: list[Part] | None = None) -> DataFrame:
    """One bronze table, or the services quarantine, as of ``version`` or now."""
    return lake.read(table, BRONZE_DDL[table], version, parts)


def bronze_rows(spark: SparkSession, root: str, table: TableSpec, date: str | None = None) -> DataFrame:
    """The bronze rows of everything delivered for one table, or of one batch date.

    Most services lines of other dates are told by a search in their path, which is much cheaper than reading its date.
    """
    if table is SERVICES:
        lines = services_lines(spark, root)
        rows = services_bronze_from_lines(lines if date is None else lines.where(F.contains("file_path", F.lit(f"{INGEST_DATE}={date}"))))
    else:
        rows = table_bronze(read_raw(spark, root, table), table)
    return rows if date is None else rows.where(F.col(INGEST_DATE) == date)


def new_quarantine_lines(lake: Lake, root: str) -> DataFrame:
    """Lines of files with an impossible folder date that are not in quarantine yet."""
    known = read_lake(lake, QUARANTINE).select("file_path").distinct()
    return (invalid_date_lines(services_lines(lake.spark, root)).withColumnRenamed("folder_value", INGEST_DATE)
            .join(known, "file_path", "left_anti"))


def load_lake(lake: Lake, root: str, tables: tuple[TableSpec, ...] = ALL_TABLES) -> int:
    """Append everything delivered to the bronze ``tables``, in one version for all of them."""
    after = lake.version()
    parts = [p for t in tables for p in lake.write(t.name, bronze_rows(lake.spark, root, t))]
    if SERVICES in tables:
        parts += lake.write(QUARANTINE, new_quarantine_lines(lake, root))
    return lake.publish("load", parts, after=after)


def load_date(lake: Lake, root: str, table: TableSpec, date: str, replace: bool = False) -> int:
    """Append one batch date to a table, or ``replace`` what the table holds for it."""
    after, rows = lake.version(), bronze_rows(lake.spark, root, table, date)
    old = [p for p in lake.parts(after) if (p.table_name, p.ingest_date) == (table.name, date)] if replace else []
    return lake.publish("replace" if replace else "append", lake.write(table.name, rows), old, after)


def publish_days(lake: Lake, root: str) -> None:
    """Publish each batch date that isn't in the lake yet as a version of its own, oldest first.

    A version holds its date's rows of all five tables.  The rows of all new dates are written in one go; only then do their
    versions appear, one by one.  After a stop, the next run goes on with the first date that has none.
    """
    after = lake.version()
    done = [r[0] for r in lake.live().select(INGEST_DATE).distinct().collect()]
    parts = [p for t in ALL_TABLES for p in lake.write(t.name, bronze_rows(lake.spark, root, t).where(~F.col(INGEST_DATE).isin(done)))]
    for date in sorted({p.ingest_date for p in parts}):
        after = lake.publish("day", [p for p in parts if p.ingest_date == date], after=after)


def day_report(lake: Lake) -> DataFrame:
    """Per day's version and table: rows added, and rows that a reader of the version finds."""
    added = lake.log().where("change = 'day'").groupBy("version", INGEST_DATE, "table_name").agg(F.sum("rows").alias("rows"))
    every = added.select("version", INGEST_DATE).distinct().withColumn("table_name", F.explode(F.array(*[F.lit(t.name) for t in ALL_TABLES])))
    so_far = Window.partitionBy("table_name").orderBy("version")
    return (every.join(added, ["version", INGEST_DATE, "table_name"], "left")
            .withColumn("rows_added", F.coalesce("rows", F.lit(0)))
            .select("version", "table_name", INGEST_DATE, "rows_added", F.sum("rows_added").over(so_far).alias("rows_total")))


def files_needed(size: int, max_bytes: int) -> int:
    """How many files a date of ``size`` bytes may lie in before it is worth compacting."""
    return 1 if size <= max_bytes else -(-2 * size // max_bytes)


def compact(lake: Lake, max_file_mb: float = 128) -> int:
    """Rewrite each date that is spread over more files than it needs; all others stay as they are.

    Rows don't change.  Compacted data may be so much smaller that fewer files do; then the date is
    rewritten again, so that a second run finds nothing left.  Returns the version; a run with nothing to do publishes one too.
    """
    max_bytes, version = int(max_file_mb * 2**20), None
    while True:
        after = lake.version()
        dates: dict[tuple[str, str], list[Part]] = {}
        for p in lake.parts(after):
            dates.setdefault((p.table_name, p.ingest_date), []).append(p)
        crowded = {of: ps for of, ps in dates.items() if sum(p.files for p in ps) > files_needed(sum(p.bytes for p in ps), max_bytes)}
        if not crowded and version:
            return version
        added = []
        for table in sorted({t for t, _ in crowded}):
            pieces = {d: sum(p.bytes for p in ps) // max_bytes for (t, d), ps in crowded.items() if t == table}
            rows = read_lake(lake, table, parts=[p for of, ps in crowded.items() if of[0] == table for p in ps])
            of_date = F.create_map(*[F.lit(x) for d, n in pieces.items() for x in (d, max(1, n))])[F.col(INGEST_DATE)]
            piece = F.monotonically_increasing_id() % of_date
            added += lake.write(table, rows.withColumn("_piece", piece).repartition(INGEST_DATE, "_piece").drop("_piece"), gathered=True)
        version = lake.publish("compact", added, [p for ps in crowded.values() for p in ps], after)


def file_report(lake: Lake) -> DataFrame:
    """Per bronze table and date: rows, and the files that hold them."""
    return (lake.live().where(F.col("table_name").isin([t.name for t in ALL_TABLES])).groupBy("table_name", INGEST_DATE)
            .agg(F.sum("rows").alias("rows"), F.sum("files").alias("files")))


def departed_customers(status: DataFrame, quarter: str) -> DataFrame:
    """Ids of the customers whose current ``status`` row of ``quarter`` says that they left."""
    return status.where((F.col("quarter") == quarter) & (F.col("churn_value") == 1)).select("customer_id").distinct()


def customer_of(table: str) -> Column:
    """The trimmed customer id of a row; that of a quarantined line is its first field."""
    if table != QUARANTINE:
        return F.trim("customer_id")
    return F.trim(F.from_csv("line", "customer_id string", SERVICES_CSV_OPTIONS)["customer_id"])


def erase_customers(lake: Lake, customers: DataFrame, broadcast_ids: int = 2_000_000) -> int:
    """Remove every row of ``customers`` (customer_id) from the bronze tables and the quarantine, in one version.

    Only dates that hold such rows are rewritten.  Rows without an id stay.  Earlier versions keep the rows until they end.
    Up to ``broadcast_ids`` customers are sent to every task, so that rows stay with their date's files and none is shuffled.
    """
    after, ids = lake.version(), customers.select(F.col("customer_id").alias("_id")).distinct().checkpoint()
    in_place = ids.count() <= broadcast_ids
    if in_place:
        ids = F.broadcast(ids)
    parts, added, removed = lake.parts(after), [], []
    for table in (*CUSTOMER_TABLES, QUARANTINE):
        of = customer_of(table) == F.col("_id")
        touched = {r[0] for r in read_lake(lake, table, parts=parts).join(ids, of, "left_semi").select(INGEST_DATE).distinct().collect()}
        old = [p for p in parts if p.table_name == table and p.ingest_date in touched]
        if old:
            added += lake.write(table, read_lake(lake, table, parts=old).join(ids, of, "left_anti"), gathered=in_place)
            removed += old
    return lake.publish("erase", added, removed, after)


def erasure_report(lake: Lake, version: int) -> DataFrame:
    """Per customer table and date: rows before ``version``, rows it removed and rows left."""
    before, after = (lake.rows_by_date(v).withColumnRenamed("rows", name) for v, name in ((version - 1, "rows_before"), (version, "left")))
    left = F.coalesce("left", F.lit(0))
    return (before.where(F.col("table_name").isin(list(CUSTOMER_TABLES))).join(after, ["table_name", INGEST_DATE], "left")
            .select("table_name", INGEST_DATE, "rows_before", (F.col("rows_before") - left).alias("removed"), left.alias("rows_after")))


def version_report(lake: Lake, table: str) -> DataFrame:
    """Per version: what changed, how many rows ``table`` had then, and whether it can still be read."""
    log = lake.log()
    oldest = log.agg(F.max("oldest")).first()[0] or 1
    gained = F.sum(F.when(F.col("table_name") == table, F.when(F.col("live"), F.col("rows")).otherwise(-F.col("rows"))))
    versions = log.where("version is not null").groupBy("version", "change").agg(F.coalesce(gained, F.lit(0)).alias("gained"))
    # The window has one row per version.
    return versions.select("version", "change", F.sum("gained").over(Window.orderBy("version")).alias("rows"), (F.col("version") >= oldest).alias("readable"))


def lake_daily_publish(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish every delivered day that the lake at ``target`` lacks, and report what each version holds."""
    lake = Lake(spark, target or new_dir(spark, "lake"))
    publish_days(lake, root)
    return day_report(lake)


def bronze_all_tables_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load all five datasets in one version of the lake and report the rows each table received per batch date.

    Services dates whose files hold only a header are listed with 0 rows.
    """
    lake = Lake(spark, target or new_dir(spark, "lake"))
    version = load_lake(lake, root)
    added = lake.log().where((F.col("version") == version) & (F.col("table_name") != QUARANTINE)).select("table_name", INGEST_DATE, "rows")
    listed = (with_folder(services_lines(spark, root).select("file_path").distinct()).where("date_valid")
              .select(F.lit(SERVICES.name).alias("table_name"), INGEST_DATE, F.lit(0).alias("rows")))
    return added.unionByName(listed).groupBy("table_name", INGEST_DATE).agg(F.sum("rows").alias("rows_written"))
