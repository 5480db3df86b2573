"""Find benchmark passages in training documents with an FM-index.

Words are runs of letters and digits, A-Z in lower case.  A phrase is WINDOW consecutive
words of a benchmark item, or a whole shorter item.  Documents are indexed in shards of a
bounded size: a suffix array gives the Burrows-Wheeler transform, whose ranks a
wavelet matrix answers, and a sample of the suffixes' positions is kept.  A backward search
takes all phrases through a shard at once; the places found are walked back to the nearest
sampled position, and overlapping ones are merged into spans to remove.

Words of no phrase can't be part of a match, so that any number of them in a row is a single
gap in the index.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from .storage import saved, table, text_blocks

WINDOW = 10
#: Bytes of text that one index covers; a longer document has an index to itself.
SHARD_BYTES = 8_000_000
#: Characters of benchmark texts that a task holds at once; more of them take further passes.
PASS_CHARS = 5_000_000
SAMPLED_EVERY = 8
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


def word_hashes(text: str | None) -> np.ndarray:
    words = WORD.findall((text or "").encode("utf-8", "replace").lower())  # bytes: only A-Z change
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


@dataclass
class Phrases:
    """Distinct phrases as rows of word numbers, right-aligned after zeros, and the items that hold each."""

    vocabulary: np.ndarray
    words: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, items: list[tuple[str, str | None]]) -> Phrases:
        holders: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = word_hashes(text).tolist()
            for i in range(max(1, len(words) - WINDOW + 1) if words else 0):
                holders.setdefault(tuple(words[i:i + WINDOW]), set()).add(item)
        vocabulary = np.unique(np.fromiter((w for p in holders for w in p), np.uint64))
        words = np.zeros((len(holders), WINDOW), np.int64)
        for row, phrase in zip(words, holders):
            row[WINDOW - len(phrase):] = np.searchsorted(vocabulary, np.array(phrase, np.uint64)) + 1
        return cls(vocabulary, words, [sorted(h) for h in holders.values()])

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for words of no phrase."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the sorted ``keys``: where its equals begin, and whether it has any."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return first, ~(new & np.append(new[1:], True))


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """The place of each suffix in sorted order, by prefix doubling; every 0 differs from all other symbols."""
    n = len(symbols)
    keys = np.where(symbols == 0, np.cumsum(symbols == 0), symbols + n)
    order = np.argsort(keys, kind="stable")
    rank = np.empty(n, np.int64)
    first, tied = groups(keys[order])
    rank[order] = first
    unsure, reach = order[tied], 1
    while len(unsure):
        # The last symbol is a 0, so a suffix with equals never reaches past the end.
        keys = rank[unsure] * n + rank[unsure + reach]
        by = np.argsort(keys, kind="stable")
        unsure, keys = unsure[by], keys[by]
        first, tied = groups(keys)
        rank[unsure] += first - groups(rank[unsure])[0]
        unsure, reach = unsure[tied], 2 * reach
    return rank


class WaveletMatrix:
    """Counts symbols before any place of a sequence, one bit at a time."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(symbols.max(initial=0)).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, ones, np.concatenate([[0], np.cumsum(~ones)]).astype(np.int32)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where places ``at`` lead to if every bit is that of ``symbol``."""
        for bit, _, zeros in self.levels:
            before = zeros[at]
            at = np.where(symbol >> bit & 1, zeros[-1] + at - before, before)
        return at

    def symbol(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), np.int64)
        for bit, ones, zeros in self.levels:
            one, before = ones[at], zeros[at]
            out |= one.astype(np.int64) << bit
            at = np.where(one, zeros[-1] + at - before, before)
        return out


class FMIndex:
    """Finds every place of many phrases in a sequence of word numbers; 0 is a gap that no phrase crosses."""

    def __init__(self, symbols: np.ndarray):
        n, rank = len(symbols), suffix_ranks(symbols)
        transform = np.empty(n, np.int64)
        transform[rank] = np.roll(symbols, 1)
        self.matrix = WaveletMatrix(transform)
        # Where suffixes of each symbol begin in sorted order, less where the matrix puts its first occurrence.
        every = np.arange(int(symbols.max(initial=0)) + 1)
        self.shift = np.searchsorted(np.sort(symbols), every) - self.matrix.down(every, np.zeros(len(every), np.int64))
        # A walk back must not cross a gap, so the symbol after each gap is sampled too.
        sampled = (np.arange(n) % SAMPLED_EVERY == 0) | (np.roll(symbols, 1) == 0)
        by_rank = np.zeros(n, bool)
        by_rank[rank[sampled]] = True
        self.sampled, self.samples_before = by_rank, np.cumsum(by_rank) - by_rank
        self.positions = np.empty(int(sampled.sum()), np.int64)
        self.positions[self.samples_before[rank[sampled]]] = np.flatnonzero(sampled)

    def back(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Of places in sorted order, where those preceded by ``symbol`` go when it is put before them."""
        return self.shift[symbol] + self.matrix.down(symbol, at)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (row of ``phrases``, position) found."""
        row = np.flatnonzero((phrases < len(self.shift)).all(axis=1))
        low, high = np.zeros(len(row), np.int64), np.full(len(row), len(self.sampled), np.int64)
        for column in phrases.T[::-1]:
            word = column[row]
            low, high = (np.where(word > 0, self.back(word, end), end) for end in (low, high))
            row, low, high = row[low < high], low[low < high], high[low < high]
        sizes = high - low
        at = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        steps, walking = np.zeros(len(at), np.int64), np.flatnonzero(~self.sampled[at])
        while len(walking):
            at[walking] = self.back(self.matrix.symbol(at[walking]), at[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[at[walking]]]
        return np.repeat(row, sizes), self.positions[self.samples_before[at]] + steps


def search_shard(texts: list[np.ndarray], phrases: Phrases) -> tuple[list[list[dict]], list[set[str]]]:
    """For each document of word hashes: the merged spans of phrases in it, and their items."""
    ends = np.cumsum([len(t) + 1 for t in texts])  # a gap follows each document
    numbers = np.zeros(ends[-1], np.int64)
    for t, end in zip(texts, ends):
        numbers[end - 1 - len(t):end - 1] = phrases.numbers(t)
    kept = np.flatnonzero((numbers > 0) | (np.roll(numbers, 1) > 0))
    spans, items = [[] for _ in texts], [set() for _ in texts]
    if not len(kept):
        return spans, items
    row, position = FMIndex(numbers[kept]).find(phrases.words)
    start = kept[position]
    for doc, r in np.unique(np.stack([np.searchsorted(ends, start, side="right"), row]), axis=1).T:
        items[doc].update(phrases.items[r])
    change = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + (phrases.words[row] > 0).sum(axis=1), -1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    for a, b in edges.reshape(-1, 2).tolist():
        doc = int(np.searchsorted(ends, a, side="right"))
        first = int(ends[doc]) - 1 - len(texts[doc])
        spans[doc].append({"start": a - first, "end": b - first})
    return spans, items


def merged(spans: list[dict]) -> list[dict]:
    out: list[dict] = []
    for s in sorted(spans, key=lambda s: s["start"]):
        if out and s["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], s["end"])
        else:
            out.append(dict(s))
    return out


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` (text, any more columns) with n_words, spans of words to remove, and items.

    ``spans`` lists merged (start, end) word numbers, the end exclusive; ``items`` the ids of
    ``benchmark`` (item_id, text) with a phrase in the document, as sorted text.  Every row stays.
    NULL and empty texts have no words; so have such items, which match nothing.  Items without an
    id count under an empty one, and items that share an id are one.  Columns of ``docs`` named like the new ones are replaced.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").distinct()
    size = F.coalesce(F.sum(F.length("text")), F.lit(0))
    passes = -(-items.agg(size).first()[0] // PASS_CHARS) or 1
    dealt = items if passes == 1 else saved(items, "benchmark-items")
    rest = [c for c in docs.columns if c not in ("text", "n_words", "spans", "items")]
    found = docs.select(F.struct(F.lit(0).alias("_"), *rest).alias("doc"), "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    for turn in range(passes):
        part = dealt.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == turn)
        phrases = Phrases.of([tuple(r) for r in part.collect()])
        found = found.mapInArrow(_search(phrases), StructType([found.schema["doc"], StructField("text", StringType()), StructField("n_words", LongType()),
                                                               StructField("spans", SPANS), StructField("items", ArrayType(StringType()))]))
    return found.select(*[F.col("doc").getField(c).alias(c) for c in rest], "text", "n_words", "spans", "items")


def _search(phrases: Phrases):
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for b in text_blocks(batches, SHARD_BYTES):
            texts = [word_hashes(t) for t in b["text"].to_pylist()]
            spans, items = b["spans"].to_pylist(), b["items"].to_pylist()
            for i, (new_spans, new_items) in enumerate(zip(*search_shard(texts, phrases))):
                if new_items:
                    spans[i], items[i] = merged(spans[i] + new_spans), sorted(new_items.union(items[i]))
            yield pa.RecordBatch.from_arrays(
                [b["doc"], b["text"], pa.array([len(t) for t in texts], pa.int64()), pa.array(spans, span),
                 pa.array(items, pa.list_(pa.string()))], ["doc", "text", "n_words", "spans", "items"])

    return run


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each whole text of ``documents`` repeats items of ``benchmark``, and which ones."""
    found = benchmark_passages(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
