"""Readers for delimited landing files.

These are thin, explicit wrappers over ``spark.read.csv``: each fixes the
options a bronze job relies on so a caller cannot forget one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from bronzeline.functions.rules import PLAIN_DECIMAL, PLAIN_INTEGER
from bronzeline.specs import CORRUPT, INGEST_DATE

# Per number type: texts that a cast reads, and the few others that Spark's CSV parser may still take for a number.
WHOLE = (rf"^{PLAIN_INTEGER}$", r"^[+-]?\p{Nd}+$")
FRACTION = (rf"^{PLAIN_DECIMAL}$", r'^[^,"]+$')
NUMBERS = {ByteType: WHOLE, ShortType: WHOLE, IntegerType: WHOLE, LongType: WHOLE, FloatType: FRACTION, DoubleType: FRACTION}


def _as_struct(schema: StructType | str) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema)


def _number(text: Column, kind: DataType) -> Column:
    """The number that Spark's CSV parser reads from a field's text, else NULL."""
    plain, possible = NUMBERS[type(kind)]
    parsed = F.from_csv(text, f"v {kind.simpleString()}")["v"]
    return F.coalesce(F.when(text.rlike(plain), text.try_cast(kind)), F.when(text.rlike(possible), parsed))


def csv_scan_typed(spark: SparkSession, path: str | list[str], schema: StructType | str,
                   sep: str = ";", check_header: bool = False) -> DataFrame:
    """Read delimited text with a header against a fixed schema.

    Fields bind by position; the header is skipped.  With ``check_header`` the
    header names must equal the schema's names, otherwise the read fails.
    Empty fields become NULL.

    Without ``check_header`` a field that is no number of its type becomes NULL.  Numbers are then read as text and
    converted afterwards, because the parser raises an exception for each field it can't convert, and in files
    with decimal commas that takes longer than all the rest.
    """
    struct = _as_struct(schema)
    if check_header:
        return spark.read.csv(path, schema=struct, sep=sep, header=True, enforceSchema=False, mode="FAILFAST")
    numbers = {} if spark.conf.get("spark.sql.columnNameOfCorruptRecord") in struct.fieldNames() else \
        {f.name: f.dataType for f in struct if type(f.dataType) in NUMBERS}
    text = StructType([StructField(f.name, StringType()) if f.name in numbers else f for f in struct])
    df = spark.read.csv(path, schema=text, sep=sep, header=True, mode="PERMISSIVE")
    return df.withColumns({c: _number(F.col(f"`{c}`"), kind) for c, kind in numbers.items()}) if numbers else df


def csv_scan_permissive(spark: SparkSession, path: str | list[str], schema: StructType | str,
                        sep: str = ";", corrupt_col: str = CORRUPT) -> DataFrame:
    """Read delimited text and keep malformed rows.

    Unparsable and missing fields are NULL, surplus fields are dropped, and the
    raw line of such a row lands in ``corrupt_col``.  Column pruning in the
    parser is switched off, so a wrong field count is flagged whatever columns
    a query reads; an unparsable value is flagged only when the query reads
    that column, because Spark converts only the columns it needs.
    """
    struct = _as_struct(schema)
    if corrupt_col not in struct.fieldNames():
        struct = StructType(list(struct.fields) + [StructField(corrupt_col, StringType())])
    return (spark.read.option("columnPruning", False)
            .csv(path, schema=struct, sep=sep, header=True, mode="PERMISSIVE",
                 columnNameOfCorruptRecord=corrupt_col))


def csv_scan_inferred(spark: SparkSession, path: str | list[str], sep: str = ",") -> DataFrame:
    """Read delimited text, names from the header and types inferred from an extra pass."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=True)


def csv_scan_directory(spark: SparkSession, path: str | list[str], sep: str = ",") -> DataFrame:
    """Read every file of a folder as one table of strings, skipping each file's header."""
    return spark.read.csv(path, sep=sep, header=True)


def landing_scan(spark: SparkSession, root: str, table: str, schema: StructType | str,
                 ingest_date: str | None = None, sep: str = ";") -> DataFrame:
    """Read one table of the dated raw layout ``<root>/<table>/ingest_date=YYYY-MM-DD/``.

    The folder value is exposed as the string column ``ingest_date``; passing a
    date keeps only that folder, which Spark prunes before listing its files.
    """
    struct = _as_struct(schema)
    if INGEST_DATE not in struct.fieldNames():
        struct = StructType(list(struct.fields) + [StructField(INGEST_DATE, StringType())])
    df = spark.read.csv(f"{root.rstrip('/')}/{table}", schema=struct, sep=sep, header=True)
    if ingest_date is not None:
        df = df.where(F.col(INGEST_DATE) == F.lit(ingest_date))
    return df
