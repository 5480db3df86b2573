"""Remove passages that appeared before, in the same or another document.

A text is cut after sentences and clauses, and within long ones: of any CUT_WITHIN words in
a row, one cut lies before the word with the smallest hash.  So a passage is cut in the
same places wherever it stands.  The words from each cut to the first that is LEAST_WORDS or more
away, forwards and backwards, are a span; every passage of 50 words holds a whole one.  Its hash
is looked up over all documents.  Every span but the first with its hash is a repeat, and all it
covers is removed.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .near_dedup import mixed
from .storage import saved, small_side, table

SENTENCE = re.compile(r"[^.!?,;:\n]*(?:[.!?,;:\n]+\s*|$)")
LEAST_WORDS = 25
#: A passage's first cut, a span and its last cut fit into twice as many words and LEAST_WORDS - 1.
CUT_WITHIN = 13
WORD = re.compile(r"\S+")
#: Letters of scripts written without spaces: each is looked at as a word, but counts as half a one.
_UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
UNSPACED = regex.compile(f"[{_UNSPACED}]")
UNSPACED_WORD = regex.compile(rf"[{_UNSPACED}]\p{{M}}*|[^\s{_UNSPACED}]+")
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)


def sentences(text: str | None) -> list[str]:
    """Sentences and clauses of ``text`` that give it back when joined."""
    return [s for s in SENTENCE.findall(text or "") if s]


def word_pattern(text: str) -> re.Pattern | regex.Pattern:
    return WORD if text.isascii() or not UNSPACED.search(text) else UNSPACED_WORD


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def cuts(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Before which words a text is cut, its end included; ``sizes`` are the words of its sentences."""
    edges = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    if sizes.max(initial=0) < CUT_WITHIN:
        return np.unique(edges)
    sentence = np.repeat(np.arange(len(sizes)), sizes)
    back = np.lib.stride_tricks.sliding_window_view(hashes, CUT_WITHIN)[:, ::-1].argmin(axis=1)
    within = np.flatnonzero(sentence[:len(back)] == sentence[CUT_WITHIN - 1:])
    return np.unique(np.concatenate([edges, within + CUT_WITHIN - 1 - back[within]]))


def spans(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and number of words of every span of ``text``."""
    parts, pattern = sentences(text), word_pattern(text or "")
    split = [s.lower().split() if pattern is WORD else [w.lower() for w in pattern.findall(s)] for s in parts]
    words = [w for of in split for w in of]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    at = cuts(hashes, np.fromiter(map(len, split), np.int64, len(split)))
    halves = np.full(len(words), 2) if pattern is WORD else np.array([1 if UNSPACED.match(w) else 2 for w in words], np.int64)
    before = np.concatenate([[0], np.cumsum(halves)])[at]
    ends = np.searchsorted(before, before + 2 * LEAST_WORDS)
    starts = np.searchsorted(before, before - 2 * LEAST_WORDS, side="right") - 1
    on, back = np.flatnonzero(ends < len(at)), np.flatnonzero(starts >= 0)
    both = np.unique(np.concatenate([on * len(at) + ends[on], starts[back] * len(at) + back]))  # many are found from either end
    first, end = at[both // len(at)], at[both % len(at)]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_BASE, len(words))[:-1], dtype=np.uint64)])
    return mixed((total[end] - total[first]) * _powers(_BACK, len(words))[first]).view(np.int64), first, end - first


def without(text: str, starts: list[int], sizes: list[int]) -> tuple[str, int]:
    """``text`` without the words of some spans, and how many sentences lose any."""
    pattern, left, removed, begin = word_pattern(text), [], 0, 0
    drop = {i for a, n in zip(starts, sizes) for i in range(a, a + n)}
    for s in sentences(text):
        places = [m.start() for m in pattern.finditer(s)]
        gone = [begin + i in drop for i in range(max(1, len(places)))]  # white space goes with the word after it
        edges = [0, *places[1:], len(s)]
        left += [s[a:b] for a, b, g in zip(edges, edges[1:], gone) if not g]
        removed += any(gone)
        begin += len(places)
    return "".join(left), removed


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, any more columns) with n_sentences, n_removed and the text that is left.

    ``n_removed`` counts the sentences and clauses that lose words.  The first span is the one with the smallest doc_id (NULL before all), then text hash, then place.
    Every row stays; a text that only repeats others becomes empty, NULL and empty texts stay
    as they are.  Rows of equal id and text are one document.
    """
    def hashed(batches):
        for b in batches:
            found = [spans(t) for t in b["text"].to_pylist()]
            span, at, size = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in range(3))
            ends = pa.array(np.cumsum([0, *(len(f[0]) for f in found)]), pa.int32())
            each = pa.StructArray.from_arrays([pa.array(span), pa.array(at, pa.int32()), pa.array(size, pa.int32())], ["span", "at", "size"])
            yield pa.RecordBatch.from_pydict({"doc_id": b["doc_id"], "text_key": b["text_key"], "spans": pa.ListArray.from_arrays(ends, each)})

    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    spanned = saved(keyed.mapInArrow(hashed, "doc_id long, text_key long, spans array<struct<span:long,at:int,size:int>>"), "span-hashes")
    # The text hash travels with every span only where an id has several texts; elsewhere a 0 stands for it.
    several = small_side(saved(spanned.groupBy(F.col("doc_id").alias("several_id")).agg(F.min("text_key").alias("least"), F.max("text_key").alias("most"))
                               .where("least != most").select("several_id", F.lit(True).alias("several")), "span-several"))

    def numbered(rows: DataFrame, text_key: str) -> DataFrame:
        return (rows.join(several, F.col("doc_id").eqNullSafe(F.col("several_id")), "left")
                .withColumn("text_no", F.when(F.col("several"), F.col(text_key)).otherwise(0)))

    places = numbered(spanned, "text_key").select("doc_id", "text_no", F.inline("spans"))
    # Written first, so that the join with it may split the places of a very common span over many tasks.
    repeated = saved(places.groupBy("span").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "text_no", "at")).alias("first"))
                     .where("n > 1").select("span", "first"), "span-repeated")
    covered = (places.join(repeated, "span")
               .where(~F.struct("doc_id", "text_no", "at").eqNullSafe(F.col("first")))
               .groupBy(F.col("doc_id").alias("id"), F.col("text_no").alias("no"))
               .agg(F.collect_set(F.struct("at", "size")).alias("repeats")))

    def cleaned(batches):
        for b in batches:
            texts, counts, removed = [], [], []
            for text, starts, sizes in zip(*(b[c].to_pylist() for c in ("text", "starts", "sizes"))):
                left, n = without(text, starts, sizes) if starts else (text, 0)
                texts.append(left)
                counts.append(len(sentences(text)))
                removed.append(n)
            yield pa.RecordBatch.from_arrays(
                [b["doc"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                ["doc", "n_sentences", "n_removed", "left_text"])

    rest = [c for c in docs.columns if c not in ("text", "n_sentences", "n_removed")]
    rows = numbered(docs.select(F.struct(*rest).alias("doc"), "doc_id", F.xxhash64("text").alias("of_text"), "text"), "of_text")
    joined = (rows.join(covered, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_no") == F.col("no")), "left")
              .select("doc", "text", F.col("repeats.at").alias("starts"), F.col("repeats.size").alias("sizes")))
    schema = StructType([joined.schema["doc"], StructField("n_sentences", LongType()), StructField("n_removed", LongType()),
                         StructField("left_text", StringType())])
    return joined.mapInArrow(cleaned, schema).select("doc.*", "n_sentences", "n_removed", F.col("left_text").alias("text"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document of ``documents`` with what is left of its text once repeated passages are gone."""
    return remove_repeats(table(spark, root, "documents").select("doc_id", "text"))
