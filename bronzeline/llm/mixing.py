"""Mix document sources to target weights.

Every document gets a hash-random key.  Within its source, documents are taken
in key order until the source's word budget is used up; a budget above the
source's size repeats the whole source first.  The cut is found from prefix sums
in two steps: over the totals of about sqrt(n) key ranges per source, then over
the about sqrt(n) keys of the one range that holds the cut.  No step sorts a
whole source, so a source with most of the rows is no special case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import saved, table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
KEY_BITS = 53


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixing_key(doc_id: Column, text: Column) -> Column:
    """A uniform key of 53 bits that depends on the row's content only."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - KEY_BITS)


def source_targets(sources: DataFrame, weights=WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add each source's ``target`` in words to ``sources`` (one row each: source, source_size, n_docs).

    Sources by code point, NULL last, carry ``weights`` in turn and share ``share``
    times all words.  No target exceeds ``most`` times its source's size: what is
    above goes to the other sources by weight.  A source is at its limit when the
    common level of words per weight, taken without the sources that fill up
    earlier, reaches its own limit.
    """
    every = Window.partitionBy()
    turn = (F.row_number().over(every.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    sized = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1))
             .withColumn("limit", F.col("source_size") * F.lit(float(most)))
             .withColumn("full_at", F.col("limit") / F.col("weight")))
    order = every.orderBy("full_at", F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) * F.lit(float(share)) - before) / rest
    levelled = sized.withColumn("level", level)
    common = F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(every)
    return (levelled.withColumn("common", common)
            .withColumn("target", F.coalesce(F.least("limit", F.col("weight") * F.col("common")), F.col("limit")))
            .select("source", "source_size", "n_docs", "target"))


def source_cuts(sized: DataFrame, **targets) -> DataFrame:
    """Where each source's budget ends, for ``sized`` rows (source, key, size).

    Returns source, source_size, target, epochs (whole repeats), cut_key and cut_words:
    keys below the cut are taken once more, the cut's own key for ``cut_words`` words.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    sources = saved(
        source_targets(totals, **targets)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                    .otherwise(0).cast("long"))
        .withColumn("rest", F.floor(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
        .withColumn("n_ranges", F.ceil(F.sqrt("n_docs")).cast("long")), "mixing-sources")
    other = sources.select(F.col("source").alias("of"), "rest", "n_ranges")
    placed = (sized.join(other, F.col("source").eqNullSafe(F.col("of")))
              .withColumn("range", F.floor(F.col("key") / F.lit(2.0 ** KEY_BITS) * F.col("n_ranges"))))

    def crossing(rows: DataFrame, by: str) -> DataFrame:
        """The row of each source at which the running total reaches what is left of the budget."""
        upto = F.sum("words").over(Window.partitionBy("source").orderBy(by))
        return (rows.withColumn("before", upto - F.col("words"))
                .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words"))))

    ranges = saved(crossing(placed.groupBy("source", "range", "rest").agg(F.sum("size").alias("words")), "range")
                   .select(F.col("source").alias("in_source"), F.col("range").alias("in_range"),
                           (F.col("rest") - F.col("before")).alias("left")), "mixing-ranges")
    keys = (placed.join(ranges, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("range") == F.col("in_range")))
            .groupBy("source", "key", F.col("left").alias("rest"))
            .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows")))
    cuts = crossing(keys, "key").select(
        F.col("source").alias("of"), F.col("key").alias("cut_key"),
        F.floor((F.col("rest") - F.col("before")) / F.col("rows")).cast("long").alias("cut_words"))
    return saved(sources.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
                 .select("source", "source_size", "target", "epochs", "cut_key", "cut_words"), "mixing-cuts")


def with_taken(sized: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add source_size, target and taken (words the mix takes, repeats counted) to rows with source, key and size."""
    cut = cuts.withColumnRenamed("source", "of")
    once_more = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
                 .when(F.col("key") == F.col("cut_key"), F.least("size", "cut_words")).otherwise(F.lit(0)))
    return (sized.join(cut, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("taken", (F.col("epochs") * F.col("size") + once_more).cast("long"))
            .drop("of", "cut_key", "cut_words", "epochs"))


def mix_sources(docs: DataFrame, **targets) -> DataFrame:
    """The mixed corpus: ``docs`` (doc_id, text, source, any more columns), each row as often as it is taken.

    The document at a source's cut appears with its first words only.  Empty and
    NULL texts have no words and are not taken.  Rows of equal id and text share
    what the cut leaves them.  Weights, share and limit are as in ``source_targets``.
    """
    keyed = docs.select(F.struct("*").alias("doc"), F.col("source"), word_count(F.col("text")).alias("size"),
                        mixing_key(F.col("doc_id"), F.col("text")).alias("key"))
    cuts = source_cuts(saved(keyed.select("source", "key", "size"), "mixing-sizes"), **targets)
    pieces = F.regexp_extract_all(F.col("doc.text"), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    words = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size"))
    text = (F.when(words == F.col("size"), F.col("doc.text"))
            .otherwise(F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")))
    return (with_taken(keyed, cuts).where("taken > 0").withColumn("copy", F.explode(copies))
            .withColumn("cut_text", text)
            .select(*[F.col("cut_text").alias(c) if c == "text" else F.col("doc").getField(c).alias(c)
                      for c in docs.columns]))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``documents``: its size in words and how many words the weighted mix takes of it."""
    docs = table(spark, root, "documents")
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              mixing_key(F.col("doc_id"), F.col("text")).alias("key")), "mixing-sizes")
    return with_taken(sized, source_cuts(sized)).select("doc_id", "size", "source_size", "target", "taken")
