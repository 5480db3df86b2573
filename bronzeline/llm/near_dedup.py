"""Group near-duplicate documents by MinHash with odd sketches.

A document is the set of its five-word shingles.  Equal sets are one node from the
start.  MinHash values, seven for each band and no two bands the same, are the keys of the bands; nodes
that share a band key are candidates.  MinHash values of a node also toggle bits of a small bitmap, its odd
sketch: the bits in which two sketches differ tell their similarity, which is precise
where it is high.  Only pairs that it does not rule out are compared on full sets.

No group is expanded into all its pairs.  In a few rounds every node meets one leader of
each band key, and the nearest by sketch are confirmed.  Then only nodes that share a
band key but not yet a component are compared, so no link between components is lost.
These get a larger, finer sketch, which also rules out pairs just below the threshold.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import components
from .storage import saved, small_side, table, text_blocks

SHINGLE = 5
#: Documents are linked if 100 * intersection >= PERCENT * union.
PERCENT = 75
HASHES, BAND_ROWS, BANDS, SKETCH_BITS = 256, 7, 64, 1024
FINE_HASHES, FINE_BITS = 2048, 2048
#: With values of their own, bands fail independently: all of them once in about 10,000 pairs at the threshold.
BAND_HASHES = BANDS * BAND_ROWS
#: Least similarity that a sketch of so many bits lets pass, over four standard errors below the threshold.
LET_PASS = {SKETCH_BITS: (HASHES, 0.55), FINE_BITS: (FINE_HASHES, 0.68)}
#: Leaders that a node meets in a round, how many of the nearest are compared on full sets, and rounds.
LEADERS_MET, LEADERS_CONFIRMED, LEADER_ROUNDS = 16, 4, 2

_rng = np.random.default_rng(20240117)
_A = _rng.integers(0, 1 << 31, FINE_HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_B = _rng.integers(0, 1 << 32, FINE_HASHES, dtype=np.uint32)
_PLACES = _rng.integers(0, 1 << 62, SHINGLE + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_OF = np.arange(BAND_HASHES).reshape(BANDS, BAND_ROWS)
_BAND_BY = _rng.integers(0, 1 << 62, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; shorter texts are one shingle, wordless ones none."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(SHINGLE, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64) * _PLACES[-1]
    for i in range(n):
        total += hashes[i:len(words) - n + 1 + i] * _PLACES[i]
    return np.unique(mixed(total))


def min_hashes(shingles: np.ndarray, hashes: int = HASHES) -> np.ndarray:
    short, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(hashes, 0xFFFFFFFF, np.uint32)
    a, b, step = _A[:hashes], _B[:hashes], (1 << 16) // hashes
    for i in range(0, len(short), step):
        np.minimum(least, (short[i:i + step, None] * a + b).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    return mixed((least[_BAND_OF].astype(np.uint64) * _BAND_BY).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def odd_sketch(least: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """Bits set by an odd number of (hash function, value) pairs."""
    at = mixed(least.astype(np.uint64) | np.arange(len(least), dtype=np.uint64) << np.uint64(32)) % np.uint64(bits)
    odd = np.bincount(at.astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, text_key, n_shingles, node (hash of the set, NULL if empty), bands and sketch."""
    def run(batches):
        for b in text_blocks(batches):
            rows = {"n_shingles": [], "node": [], "bands": [], "sketch": []}
            for text in b["text"].to_pylist():
                shingles = shingle_set(text)
                least = min_hashes(shingles, BAND_HASHES) if len(shingles) else None
                rows["n_shingles"].append(len(shingles))
                rows["node"].append(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64)
                                    if len(shingles) else None)
                rows["bands"].append(None if least is None else band_keys(least))
                rows["sketch"].append(None if least is None else odd_sketch(least[:HASHES]))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_pydict(
                {"doc_id": b["doc_id"], "text_key": b["text_key"], "n_shingles": pa.array(rows["n_shingles"], pa.int64()),
                 "node": pa.array(rows["node"], pa.int64()), "bands": pa.array(rows["bands"], longs),
                 "sketch": pa.array(rows["sketch"], longs)})

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, "doc_id long, text_key long, n_shingles long, node long, bands array<long>, sketch array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough."""
    def run(batches):
        for b in text_blocks(batches, columns=("set_a", "set_b")):
            keep = []
            for x, y in zip(b["set_a"].to_pylist(), b["set_b"].to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda of: sets.select(F.col("node").alias(of), F.col("shingles").alias(f"set_{of}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long")


def differing_bits(x: str, y: str, bits: int = SKETCH_BITS) -> Column:
    """Number of bits in which two sketch columns differ."""
    return sum((F.bit_count(F.col(x)[i].bitwiseXOR(F.col(y)[i])) for i in range(bits // 64)), F.lit(0))


def most_bits(bits: int) -> int:
    """In how many bits sketches are expected to differ at the least similarity that they let pass."""
    hashes, similarity = LET_PASS[bits]
    return int(bits / 2 * (1 - math.exp(-4 * hashes * (1 - similarity) / bits)))


def not_ruled_out(a: str, b: str, bits: int = SKETCH_BITS) -> Column:
    """Whether sizes and odd sketches (n_ and s_ columns) leave the similarity of two nodes open."""
    sized = F.least(f"n_{a}", f"n_{b}") * 100 >= F.greatest(f"n_{a}", f"n_{b}") * PERCENT
    return sized & (differing_bits(f"s_{a}", f"s_{b}", bits) <= most_bits(bits))


def sketched(nodes: DataFrame, of: str) -> DataFrame:
    return nodes.select(F.col("node").alias(of), F.col("n_shingles").alias(f"n_{of}"), F.col("sketch").alias(f"s_{of}"))


def finely_sketched(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """``nodes`` (node, bands) with their set sizes and finer odd sketches: y, n_y, s_y and bands_y."""
    def run(batches):
        for b in text_blocks(batches, columns=("shingles",)):
            shingles = [np.frombuffer(s, np.uint64) for s in b["shingles"].to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {"y": b["node"], "n_y": pa.array([len(s) for s in shingles], pa.int64()), "s_y": pa.array(
                    [odd_sketch(min_hashes(s, FINE_HASHES), FINE_BITS) for s in shingles], pa.list_(pa.int64())),
                 "bands_y": b["bands"]})

    return nodes.join(sets, "node").select("node", "bands", "shingles").mapInArrow(
        run, "y long, n_y long, s_y array<long>, bands_y array<long>")


def text_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The full shingle set of each of ``nodes`` (node, doc_id, text_key), from its document's text."""
    def run(batches):
        for b in text_blocks(batches):
            yield pa.RecordBatch.from_pydict({"node": b["node"], "shingles": pa.array(
                [shingle_set(t).tobytes() for t in b["text"].to_pylist()], pa.binary())})

    of = small_side(saved(nodes.select("node", F.col("doc_id").alias("id"), F.col("text_key").alias("key")), "dedup-wanted"))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return (keyed.join(of, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")))
            .select("node", "text").mapInArrow(run, "node long, shingles binary").dropDuplicates(["node"]))


def node_roots(docs: DataFrame, signed: DataFrame) -> DataFrame:
    """(node, root) for nodes that are linked to others."""
    nodes = (signed.where("node is not null").groupBy("node")
             .agg(F.min(F.struct("doc_id", "text_key")).alias("of"), F.first("n_shingles").alias("n_shingles"),
                  F.first("bands").alias("bands"), F.first("sketch").alias("sketch")))
    nodes = saved(nodes.select("node", "of.*", "n_shingles", "bands", "sketch"), "dedup-nodes")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = saved(banded.join(shared, "band"), "dedup-members")
    wanted = members.select("node").distinct()
    sets = saved(text_sets(docs, nodes.join(wanted, "node", "left_semi")), "dedup-sets")

    some = Window.partitionBy("b").orderBy(F.desc("shared"), F.xxhash64("a", "b"))
    nearest = Window.partitionBy("b").orderBy(differing_bits("s_a", "s_b"), "a")
    links, rooted = None, members.withColumn("root", F.col("node"))
    for turn in range(LEADER_ROUNDS):
        # Another order of the nodes in each band and round makes for many leaders of a large group.
        leaders = rooted.groupBy("band").agg(F.min_by(F.struct("node", "root"), F.xxhash64("node", "band", F.lit(turn))).alias("leader"))
        met = (rooted.join(leaders, "band").where("root != leader.root")
               .groupBy(F.col("leader.node").alias("a"), F.col("node").alias("b")).agg(F.count(F.lit(1)).alias("shared"))
               .withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= LEADERS_MET).select("a", "b"))
        met = (met.join(sketched(nodes, "b"), "b").join(sketched(nodes, "a"), "a").where(not_ruled_out("a", "b"))
               .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= LEADERS_CONFIRMED).select("a", "b"))
        found = confirmed(met, sets)
        links = saved(found if links is None else links.union(found), "dedup-links")
        roots = saved(components(links), "dedup-roots")
        rooted = saved(members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "dedup-rooted")

    heads = rooted.groupBy("band").agg(F.mode("root").alias("head"), F.min("root").alias("least"), F.max("root").alias("most"))
    open_bands = saved(rooted.join(heads.where("least != most").select("band", "head"), "band"), "dedup-open")
    fine = saved(finely_sketched(open_bands.groupBy("node").agg(F.collect_set("band").alias("bands")), sets), "dedup-fine")
    every = open_bands.withColumnRenamed("node", "y").join(fine, "y")
    # Of a band key whose nodes lie in several components, those outside the most common one meet all others.
    apart = every.where("root != head").select(F.col("band").alias("x_band"), F.col("root").alias("x_root"), *[
        F.col(f"{c}y").alias(f"{c}x") for c in ("", "n_", "s_", "bands_")])
    # A pair comes from the least band key that both share, and once where both are outside.
    once = (F.col("band") == F.array_min(F.array_intersect("bands_x", "bands_y"))) & ((F.col("root") == F.col("head")) | (F.col("x") < F.col("y")))
    across = apart.join(every, (F.col("x_band") == F.col("band")) & (F.col("x_root") != F.col("root"))
                        & not_ruled_out("x", "y", FINE_BITS) & once).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    more = saved(confirmed(saved(across, "dedup-across"), sets), "dedup-more")
    return components(links.union(more)) if more.take(1) else roots


def with_roots(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, text_key, n_shingles and root, which linked rows share (NULL without words)."""
    signed = saved(signatures(docs), "dedup-signatures")
    roots = node_roots(docs, signed)
    return saved(signed.select("doc_id", "text_key", "n_shingles", "node").join(roots, "node", "left")
                 .withColumn("root", F.coalesce("root", "node")).drop("node"), "dedup-grouped")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, text_key, n_shingles, root, component_id and kept.

    ``component_id`` is the smallest id that links lead to, the row's own included, and
    ``kept`` marks the row that has it.  NULL, empty and blank texts are linked with nothing and kept.
    Equal texts under one id are kept or dropped alike; a NULL id counts as larger than any other.
    """
    grouped = with_roots(docs)
    # Written first, so that the join with it may split the rows of a very large component.
    least = saved(grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least")), "dedup-least")
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return (grouped.join(least, "root", "left").withColumn("component_id", component)
            .select("doc_id", "text_key", "n_shingles", "root", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: one row of each group stays, with all its columns."""
    alone = F.when(F.col("root").isNull(), F.struct("doc_id", "text_key"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key"))
    grouped = with_roots(docs)
    of = grouped.groupBy("root", alone.alias("alone")).agg(first.alias("of")).select("of.doc_id", "of.text_key", F.lit(True).alias("kept"))
    # How many rows have each id and text is counted on slim rows, so that only repeated documents are shuffled whole.
    rows = grouped.select("doc_id", "text_key", F.lit(False).alias("kept")).unionByName(of)
    kept = small_side(saved(rows.groupBy("doc_id", "text_key").agg((F.count(F.lit(1)) > 2).alias("repeated"), F.max("kept").alias("kept")).where("kept")
                            .select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "repeated"), "dedup-kept"))
    keyed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("of_id"), F.xxhash64("text").alias("of_text"))
    found = keyed.join(kept, F.col("of_id").eqNullSafe(F.col("id")) & (F.col("of_text") == F.col("key")))
    return (found.where("not repeated").unionByName(found.where("repeated").dropDuplicates(["of_id", "of_text"])).select("doc.*"))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over the whole texts of ``documents``."""
    return near_duplicates(table(spark, root, "documents")).drop("text_key", "root")
