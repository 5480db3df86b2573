"""Find passages that repeat with a fixed period, and keep one period of each.

A run is a stretch of words with smallest period p (words p apart are equal) that holds at
least two periods and LEAST_LENGTH words, and that no neighbouring word extends.

Periods below SHORT are found by comparing the words with themselves, once for each lag.
Longer ones are found scale by scale, periods from w to 2w at each.  Of the half as long word
sequences in a window, the one with the smallest hash, the window's minimizer, is the same
one period later.  So each run holds two equal minimizers one period apart, and such pairs
are extended both ways as far as the words agree.

Where text repeats with a much shorter period, equal minimizers lie close together in a
cluster.  Any distance between two clusters also occurs between the first of one and some
member of the other, and only such pairs are looked at: their number stays in proportion to the text.

Words and sequences are compared by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from .near_dedup import mixed
from .storage import text_blocks

LEAST_LENGTH = 12
SHORT = 32
#: Bytes of text that are looked at together; a longer document is looked at alone.
BLOCK_BYTES = 8_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
RUNS = ArrayType(StructType([StructField(c, LongType()) for c in ("start", "length", "period")]))


def stretches(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First members and lengths of the stretches of consecutive numbers in ``at``."""
    new = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    return at[new], np.diff(new, append=len(at))


def short_runs(words: np.ndarray, periods: range) -> list[np.ndarray]:
    """(start, end, period) of stretches with each of the ``periods``, by comparing words with those a period later."""
    found = []
    for p in periods:
        start, agree = stretches(np.flatnonzero(words[:-p] == words[p:]))
        long = agree >= max(p, LEAST_LENGTH - p)
        found.append(np.stack([start[long], start[long] + agree[long] + p, np.full(long.sum(), p)], axis=1))
    return found


def minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each place, where the first smallest of the ``window`` hashes from there lies; ``window`` is a power of two."""
    at, width = np.arange(len(hashes)), 1
    while width < window:
        left, right = at[:-width], at[width:]
        at = np.where(hashes[right] < hashes[left], right, left)
        width *= 2
    return at


def candidate_pairs(hashes: np.ndarray, chosen: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``chosen`` places with equal hashes that lie ``scale`` to twice as far apart, one of them first of its cluster."""
    values, group = np.unique(hashes[chosen], return_inverse=True)
    apart = len(hashes) + 2 * scale
    keys = np.sort(group * apart + chosen)
    first = keys[np.diff(keys, prepend=-apart) > scale // 4]
    pairs = []
    for low, high in ((scale, 2 * scale), (1 - 2 * scale, 1 - scale)):
        begin, end = np.searchsorted(keys, first + low), np.searchsorted(keys, first + high)
        sizes = np.maximum(end - begin, 0)
        other = keys[np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        pairs.append(np.stack([np.repeat(first, sizes), other]))
    both = np.concatenate(pairs, axis=1) % apart
    return both.min(axis=0), both.max(axis=0)


class Agreement:
    """How far words agree after or before two places, by binary search over hashes of whole stretches."""

    def __init__(self, words: np.ndarray):
        self.powers = np.cumprod(np.append(np.uint64(1), np.full(len(words), BASE)), dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(words) * self.powers[:-1], dtype=np.uint64)])

    def equal(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from ``a`` equal those from ``b``, which is not before ``a``."""
        return (self.sums[a + size] - self.sums[a]) * self.powers[b - a] == self.sums[b + size] - self.sums[b]

    def reach(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
        """How many words, at most ``most``, agree from ``a`` and ``b`` on (``way`` 1) or before them (``way`` -1)."""
        low, high = np.zeros(len(a), np.int64), most
        while (low < high).any():
            middle = (low + high + 1) // 2
            back = middle if way < 0 else 0
            same = self.equal(a - back, b - back, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def long_runs(words: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """(start, end, period) of stretches with periods from SHORT on; ``sizes`` are the documents' numbers of words."""
    found, scale, width = [], SHORT, 1
    place, hashes = np.arange(len(words)), mixed(words)
    while len(sizes) and sizes.max() >= 2 * scale:
        # Only documents that can hold two such periods go on.
        large = np.repeat(sizes >= 2 * scale, sizes)
        place, hashes, sizes = place[large], hashes[large], sizes[sizes >= 2 * scale]
        while width < scale // 2:
            later = np.concatenate([hashes[width:], np.zeros(width, np.uint64)])
            hashes, width = mixed(hashes * np.uint64(3) + later), 2 * width
        document_end = np.repeat(np.cumsum(sizes), sizes)
        least = minimizers(hashes, scale // 2)
        inside = np.arange(len(least)) + scale <= document_end[:len(least)]
        a, b = candidate_pairs(hashes, np.unique(least[inside]), scale)
        same = document_end[a] == document_end[b]
        a, b = a[same], b[same]
        if len(a):
            agreement = Agreement(words[place])
            begin = document_end[a] - np.repeat(sizes, sizes)[a]
            before = agreement.reach(a, b, a - begin, -1)
            after = agreement.reach(a, b, document_end[b] - b, 1)
            long = before + after >= b - a
            start = place[(a - before)[long]]
            found.append(np.stack([start, start + (before + after + b - a)[long], (b - a)[long]], axis=1))
        scale *= 2
    return found


def runs_of(texts: list[np.ndarray]) -> list[np.ndarray]:
    """For each text of word hashes: its runs (start, length, period) by start, then period."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    words = np.concatenate([*texts, np.zeros(0, np.uint64)])
    gapped = np.concatenate([np.append(t, np.uint64(i)) for i, t in enumerate(texts)])  # no word hash is that small
    starts = ends - sizes
    short = np.concatenate([np.zeros((0, 3), np.int64), *short_runs(gapped, range(1, min(SHORT, len(gapped))))])
    short[:, :2] -= np.searchsorted(ends + np.arange(len(texts)), short[:, :1], side="right")
    found = np.concatenate([short, *long_runs(words, sizes)])
    # A multiple of the smallest period has the same stretch.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    found = found[(np.diff(found[:, :2], axis=0, prepend=-1) != 0).any(axis=1)]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    cut = np.searchsorted(found[:, 0], starts)
    found[:, 1] -= found[:, 0]
    parts = np.split(found, cut[1:])
    return [p - np.array([s, 0, 0]) for p, s in zip(parts, starts)]


def repeated_words(runs: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a run after its first period."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:-1] > 0


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` (text, any more columns) with n_words, runs and the text that is left.

    ``runs`` lists (start, length, period) in words, by start and then period.  A word that lies in a run
    after its first period is dropped, and the words left are joined by one space; a text
    without runs stays as it is.  Every row stays; NULL, empty and blank texts
    have no words and no runs.  Columns of ``docs`` named n_words or runs are replaced.
    """
    rest = [f for f in docs.schema if f.name not in ("text", "n_words", "runs")]
    schema = StructType([*rest, StructField("n_words", LongType()), StructField("runs", RUNS), StructField("text", StringType())])

    def run(batches):
        for b in text_blocks(batches, BLOCK_BYTES):
            texts = b["text"].to_pylist()
            words = [(t or "").encode("utf-8", "replace").split() for t in texts]  # bytes: ASCII white space only
            hashes = [np.fromiter(map(xxhash.xxh3_64_intdigest, w), np.uint64, len(w)) for w in words]
            runs = runs_of(hashes)
            for i, found in enumerate(runs):
                if len(found):
                    gone = repeated_words(found, len(words[i])).tolist()
                    texts[i] = b" ".join(w for w, g in zip(words[i], gone) if not g).decode()
            every = np.concatenate([np.zeros((0, 3), np.int64), *runs])
            fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in every.T], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), fields)
            yield pa.RecordBatch.from_arrays(
                [*[b[f.name] for f in rest], pa.array([len(w) for w in words], pa.int64()), lists, pa.array(texts, pa.string())],
                schema.names)

    return docs.select(*[f.name for f in rest], "text").mapInArrow(run, schema)
