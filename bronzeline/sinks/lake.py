"""Tables of one folder with a common log of changes.

Every write puts its rows into a folder of its own,
``<root>/<table>/commit=<id>/ingest_date=<date>/``, which nobody reads until a change names it.
A change is one small file of the log: the date folders that it adds to the tables and those
that it takes out.  Its version number is its name, and it is renamed into place, which fails
where that version exists.  So a change of any number of tables appears all at once or not at
all, a writer that stops leaves readers what they had, and of two writers who start from the same version
one has to begin again.  Readers follow the log up to the version they ask for.

The log has one line per date folder: its size depends on the calendar and the number of changes, not on rows.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bronzeline.sinks.snapshots import partition_folders, path_exists
from bronzeline.sinks.writes import date_counts
from bronzeline.specs import INGEST_DATE

COMMIT = "commit"
LOG = (f"version int, change string, live boolean, table_name string, {INGEST_DATE} string, {COMMIT} string, "
       "rows bigint, files bigint, bytes bigint, oldest int")
# Room for 27 years of dates in one write.
COUNTED_DATES = 10_000


class VersionTaken(RuntimeError):
    """Another writer has published the version that this change was to be."""


class VersionEnded(ValueError):
    """The version can't be read any more."""


@dataclass(frozen=True)
class Part:
    """The rows of one table and date that one commit wrote."""

    table_name: str
    ingest_date: str
    commit: str
    rows: int
    files: int
    bytes: int


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.written: dict[str, str] = {}

    def log(self) -> DataFrame:
        """All changes, one row per date folder that one adds (``live``) or takes out; a change of no folder has one row without a table."""
        path = f"{self.root}/log"
        return self.spark.read.schema(LOG).json(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], LOG)

    def version(self) -> int:
        """The latest version, 0 before the first."""
        return self.log().agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]

    def live(self, version: int | None = None) -> DataFrame:
        """The date folders that make up the tables in ``version``, or now: the columns of Part."""
        log = self.log().where("table_name is not null")
        if version is not None:
            log = log.where(F.col("version") <= version)
        return (log.groupBy("table_name", INGEST_DATE, COMMIT)
                .agg(F.min("live").alias("live"), *[F.max(c).alias(c) for c in ("rows", "files", "bytes")])
                .where("live").drop("live"))

    def parts(self, version: int | None = None) -> list[Part]:
        return [Part(**r.asDict()) for r in self.live(version).collect()]

    def rows_by_date(self, version: int | None = None) -> DataFrame:
        """(table_name, ingest_date, rows), as counted when the rows were written."""
        return self.live(version).groupBy("table_name", INGEST_DATE).agg(F.sum("rows").alias("rows"))

    def read(self, table: str, ddl: str, version: int | None = None, parts: list[Part] | None = None) -> DataFrame:
        """The rows of ``table`` in ``version``, or only those of some ``parts``."""
        if version is not None:
            oldest = self.log().agg(F.max("oldest")).first()[0]
            if oldest is not None and version < oldest:
                raise VersionEnded(f"{self.root}: version {version} has ended, the oldest is {oldest}")
        dates: dict[str, list[str]] = {}
        for p in self.parts(version) if parts is None else parts:
            if p.table_name == table:
                dates.setdefault(p.commit, []).append(p.ingest_date)
        schema = StructType.fromDDL(ddl)
        if not dates:
            return self.spark.createDataFrame([], schema)
        wanted = F.lit(False)
        for commit, of in dates.items():
            wanted |= (F.col(COMMIT) == commit) & F.col(INGEST_DATE).isin(of)
        rows = (self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}")
                .parquet(*[f"{self.root}/{table}/{COMMIT}={c}" for c in dates]))
        return rows.where(wanted).select(*schema.fieldNames())

    def write(self, table: str, rows: DataFrame, gathered: bool = False) -> list[Part]:
        """Write ``rows`` where no reader looks yet and return their parts, to be published.

        Unless they are ``gathered`` already, rows are brought together by date, a large date in several tasks.
        They are counted by date while they are written.  Only if there are more dates than that count has room for are
        they read again.
        """
        commit = f"c{uuid.uuid4().hex[:16]}"
        path = self.written[commit] = f"{self.root}/{table}/{COMMIT}={commit}"
        seen = Observation(commit)
        (rows if gathered else rows.hint("rebalance", INGEST_DATE)).observe(
            seen, date_counts(INGEST_DATE, range(COUNTED_DATES)).alias("dates")).write.partitionBy(INGEST_DATE).parquet(path)
        folders = partition_folders(self.spark, path)
        counts = {r["item"] or None: r["count"] for r in seen.get["dates"] or ()}
        if counts.keys() != folders.keys():
            counts = dict(self.spark.read.schema(f"{INGEST_DATE} string").parquet(path).groupBy(INGEST_DATE).count().collect())
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        sizes = {date: folder.getFileSystem(conf).getContentSummary(folder) for date, folder in folders.items()}
        return [Part(table, date, commit, counts[date], of.getFileCount(), of.getLength()) for date, of in sizes.items()]

    def publish(self, change: str, added: list[Part], removed: list[Part] = (), after: int | None = None) -> int:
        """Make one change visible and return its version: the one ``after`` the version that the change was made from."""
        version = (self.version() if after is None else after) + 1
        lines = [{"version": version, "change": change, "live": live, **asdict(p)} for live, of in ((True, added), (False, removed)) for p in of]
        self._put(f"{version:010d}.json", lines or [{"version": version, "change": change}])
        return version

    def end_versions(self, keep: int) -> DataFrame:
        """End all versions but the latest ``keep`` and delete the date folders that only they need.

        The versions end first, so a stop midway leaves every other one whole.  Only folders that this object has
        written are deleted.  Those of earlier runs are returned (table_name, ingest_date, commit), to be deleted by whoever
        looks after the storage.
        """
        oldest = max(1, self.version() - keep + 1)
        ended = self.log().agg(F.coalesce(F.max("oldest"), F.lit(1))).first()[0]
        if oldest > ended:
            self._put(f"oldest-{oldest:010d}.json", [{"oldest": oldest}])
        unneeded = self.log().where((~F.col("live")) & (F.col("version") <= max(oldest, ended))).select("table_name", INGEST_DATE, COMMIT)
        own = unneeded.where(F.col(COMMIT).isin(list(self.written)))
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        for r in own.collect():
            folder = hadoop.Path(self.written[r[COMMIT]], f"{INGEST_DATE}={r[INGEST_DATE]}")
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return unneeded.where(~F.col(COMMIT).isin(list(self.written)))

    def _put(self, name: str, lines: list[dict]) -> None:
        """Create a file of the log with its whole content at once; one that exists is never replaced."""
        context = self.spark.sparkContext
        hadoop, conf = context._jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()
        folder = hadoop.Path(f"{self.root}/log")
        fs = folder.getFileSystem(conf)
        unfinished = fs.makeQualified(hadoop.Path(folder, f".{uuid.uuid4().hex}"))
        out = fs.create(unfinished)
        out.write(bytearray("\n".join(map(json.dumps, lines)).encode()))
        out.close()
        never_replace = context._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            hadoop.FileContext.getFileContext(fs.getUri(), conf).rename(unfinished, fs.makeQualified(hadoop.Path(folder, name)), never_replace)
        except Py4JJavaError as failed:
            fs.delete(unfinished, False)
            if "FileAlreadyExistsException" in failed.java_exception.getClass().getName():
                raise VersionTaken(f"{self.root}: {name} exists") from failed
            raise
