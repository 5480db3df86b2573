"""Which conversations share their first turns: every distinct prefix with its members.

Conversations are sorted by their turns, so that those with a common prefix lie together.  For
each row the length of the prefix that it shares with the row before is known, and a sparse
table answers the smallest such length over any range of rows.  Each prefix of a row searches
the table by powers of two for the rows before and after that share it: these are its members,
found independently of all other prefixes.

The sorted rows are dealt into shards of bounded size, and only prefixes that span a border between
shards, at most as many per border as its two rows share turns, are put together afterwards.
All figures of a prefix are sums over its rows, so no prefix needs its members in one place.

Turns are compared by 128-bit hashes of role and text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved, small_side

ROWS_PER_SHARD = 50_000
NO_ID = 2**63 - 1
NODE = ("origin int, depth long, parent_origin int, conv_id long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, shard int, ends array<long>")


def sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Smallest values over ranges of 1, 2, 4, ... rows from each row on."""
    levels = [values]
    while len(levels[-1]) > 1 << len(levels) - 1:
        last, half = levels[-1], 1 << len(levels) - 1
        levels.append(np.minimum(last[:-half], last[half:]))
    return levels


def extent(levels: list[np.ndarray], row: np.ndarray, depth: np.ndarray, way: int) -> np.ndarray:
    """The last row after (``way`` 1) or before (-1) each ``row`` that shares its first ``depth`` turns."""
    row = row.copy()
    for power in range(len(levels) - 1, -1, -1):
        size, least = 1 << power, levels[power]
        begin = row + 1 if way > 0 else row - size + 1
        possible = (begin >= 1) & (begin < len(least))
        row += way * size * (possible & (least[np.where(possible, begin, 0)] >= depth))
    return row


def smallest(levels: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest value from row ``first`` to row ``last``."""
    out, power = np.empty(len(first), np.int64), np.log2(last - first + 1).astype(int)
    for p in np.unique(power):
        of = power == p
        out[of] = np.minimum(levels[p][first[of]], levels[p][last[of] + 1 - (1 << p)])
    return out


def shared_before(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many first turns each row shares with the row before; -1 for the first row."""
    begin = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(sizes)), sizes)
    depth = np.arange(len(keys)) - begin[row]
    before = np.where(depth < sizes[row - 1], begin[row - 1] + depth, 0)
    differs = (depth >= sizes[row - 1]) | (keys[before] != keys).any(axis=1)
    shared = sizes.copy()
    np.minimum.at(shared, row[differs], depth[differs])
    shared[:1] = -1
    return shared


def shard_nodes(keys: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, ids: np.ndarray, borders: np.ndarray, through: np.ndarray,
                at: int) -> dict:
    """Figures of every prefix of a shard's sorted rows, as far as its rows hold them.

    ``borders`` are the turns shared across the border before each shard (-1 before the first) and
    one -1 after the last; ``through`` those shared by all rows of a shard and the last of the shard before.
    ``at`` is this shard's place.  A prefix that spans borders names the
    shard in which it begins as its origin.
    """
    n, shared = len(sizes), shared_before(keys, sizes)
    row = np.repeat(np.arange(n), sizes + 1)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1)
    levels = sparse_table(shared)
    first, last = extent(levels, row, depth, -1), extent(levels, row, depth, 1)
    least_id = smallest(sparse_table(ids), first, last)
    shared[0], after = borders[at], borders[at + 1]

    # The shard in which a prefix that reaches back over the border begins; those that only go on begin here.
    back, on = (first == 0) & (depth <= borders[at]), (last == n - 1) & (depth <= after)
    reach = np.minimum.accumulate(np.append(borders[at], through[:at][::-1]))  # how deep prefixes go back over more and more shards
    origin = np.where(back, at - np.searchsorted(-reach, -depth, side="right"), np.where(on, at, -1))

    node = np.flatnonzero(first == row)
    row, depth, last = row[node], depth[node], last[node]
    total = np.concatenate([[0], np.cumsum(lengths)])
    begin = np.cumsum(sizes) - sizes
    up_to = lambda r, d: total[begin[r] + np.maximum(d, 0)] - total[begin[r]]
    rows, before = np.arange(n), lambda values: np.concatenate([[0], np.cumsum(values)])
    of_rows = up_to(rows, sizes)
    text, new_text = before(of_rows), before(of_rows - up_to(rows, shared))
    leaf = before(np.append(shared[1:], after) < sizes)
    branch = np.sort((shared * n + rows)[(shared >= 0) & (shared < sizes) & (rows > 0)])
    members = last - row + 1
    distinct = new_text[last + 1] - new_text[row + 1] + of_rows[row] - up_to(row, np.maximum(shared[row], depth - 1))
    ends = np.where(depth == sizes[row], np.bincount(first[np.cumsum(sizes + 1) - 1], minlength=n)[row], 0)
    return {
        "origin": origin[node], "depth": depth, "parent_origin": np.where(depth > 0, origin[node - 1], -1),
        "conv_id": least_id[node], "parent_conv_id": np.where(depth > 0, least_id[node - 1], -1), "n_convs": members,
        "n_children": np.searchsorted(branch, depth * n + last + 1) - np.searchsorted(branch, depth * n + row + 1)
        + ((sizes[row] > depth) & (shared[row] <= depth)),
        "n_leaves": leaf[last + 1] - leaf[row],
        "saved_tokens": text[last + 1] - text[row] - members * up_to(row, depth - 1) - distinct,
        "first_end": row, "ends": ends}


def common_turns(a: list, b: list) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every distinct prefix of ``conversations`` (conv_id, turns: array of role and text).

    The first result has one row per prefix, the empty one included: ``conv_id`` (smallest member) and ``depth``
    (turns), which identify it, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (longest
    prefixes that begin with it) and ``saved_tokens``: how many characters less its members' remaining
    turns take when every prefix is stored once, its own last turn included.  The second result lists the conversations that end at a
    prefix: conv_id, depth, part and ``ends``, their ids in ascending order within and over the parts.

    NULL roles and texts count as empty, and NULL turns as no turns.  Every row is a member, also when ids repeat; a
    NULL id counts as NO_ID.  Without conversations there are no prefixes.  Other columns are ignored.
    """
    spark = conversations.sparkSession
    said = lambda m: [F.coalesce(m["role"], F.lit("")), F.coalesce(m["text"], F.lit(""))]
    turns = F.coalesce("turns", F.array())
    keyed = saved(conversations.select(
        F.coalesce("conv_id", F.lit(NO_ID)).alias("conv_id"),
        F.transform(turns, lambda m: F.struct(F.xxhash64(F.lit(0), *said(m)).alias("a"), F.xxhash64(F.lit(1), *said(m)).alias("b"))).alias("keys"),
        F.transform(turns, lambda m: F.length(said(m)[1]).cast("long")).alias("lengths")), "trie-keys")
    shards = -(-keyed.count() // ROWS_PER_SHARD) or 1
    # Sorted by id too, so that any number of equal conversations can be split.
    placed = saved(keyed.repartitionByRange(shards, "keys", "conv_id").sortWithinPartitions("keys", "conv_id")
                   .select(F.spark_partition_id().alias("shard"), F.monotonically_increasing_id().alias("row"), "*"), "trie-sorted")
    edges = placed.groupBy("shard").agg(F.min("keys").alias("first"), F.max("keys").alias("last")).orderBy("shard").collect()
    places = {e["shard"]: i for i, e in enumerate(edges)}
    borders = np.array([-1, *[common_turns(a["last"], b["first"]) for a, b in zip(edges, edges[1:])], -1])
    through = np.minimum(borders[:-1], [common_turns(e["first"], e["last"]) for e in edges])

    def nodes_of(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("row").combine_chunks()
        keys = rows["keys"].combine_chunks().flatten()
        ids = rows["conv_id"].to_numpy()
        at = places[rows["shard"][0].as_py()]
        found = shard_nodes(np.stack([keys.field(c).to_numpy() for c in ("a", "b")], axis=1),
                            rows["lengths"].combine_chunks().flatten().to_numpy(),
                            np.diff(rows["keys"].combine_chunks().offsets.to_numpy()).astype(np.int64), ids, borders, through, at)
        first, count = found.pop("first_end"), found.pop("ends")
        begin = np.cumsum(count) - count
        ending = ids[np.repeat(first - begin, count) + np.arange(count.sum())]
        columns = {c: pa.array(v, pa.int32() if "origin" in c else pa.int64(),
                               mask=v < 0 if "origin" in c else found["depth"] == 0 if c == "parent_conv_id" else None)
                   for c, v in found.items()}
        return pa.table({**columns, "shard": pa.array(np.full(len(first), at), pa.int32()),
                         "ends": pa.ListArray.from_arrays(pa.array(np.append(begin, count.sum()), pa.int32()), pa.array(ending))})

    pieces = saved(placed.groupBy("shard").applyInArrow(nodes_of, NODE), "trie-pieces")
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    spanning = saved(pieces.where("origin is not null").groupBy("origin", "depth").agg(
        F.min("parent_origin").alias("parent_origin"), F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in figures]), "trie-spanning")
    whole = lambda of, name: small_side(spanning.select(F.col("origin").alias(of), F.col("depth").alias("of_depth"), F.col("conv_id").alias(name)))
    columns = ["depth", "parent_origin", "conv_id", "parent_conv_id", *figures]
    nodes = (pieces.where("origin is null").select(*columns).unionByName(spanning.select(*columns))
             .withColumn("of_depth", F.col("depth") - 1).join(whole("parent_origin", "parent"), ["parent_origin", "of_depth"], "left")
             .select("conv_id", "depth", F.coalesce("parent", "parent_conv_id").alias("parent_conv_id"), *figures))
    ends = (pieces.where(F.size("ends") > 0).withColumn("of_depth", F.col("depth")).join(whole("origin", "of"), ["origin", "of_depth"], "left")
            .select(F.coalesce("of", "conv_id").alias("conv_id"), "depth", F.col("shard").alias("part"), "ends"))
    return nodes, ends
