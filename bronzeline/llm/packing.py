"""Pack documents that share rare words into training sequences of fixed length.

Documents are tokenized once; whole windows of long ones become sequences of their
own.  What is left, less than a window for each document, is dealt by range
of a lexical key into shards of bounded size.  Each shard builds a BM25 index.  The next
unused document seeds a window, and its best unused neighbours fill it; the last one is cut,
and its rest seeds the next window, so that only a shard's last sequence needs padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import saved, table, text_blocks
from .tokens import word_encoder

WINDOW = 2048
END = 1
TOKENS_PER_SHARD = 1 << 21
#: Share of a shard's documents that must hold a term for it to be stored densely.
COMMON = 1 / 16
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def lexical_key(ids: np.ndarray) -> int:
    """The smallest hash of a document's terms: documents that share many terms often share it."""
    return int((ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)).min())


class WordIndex:
    """BM25 over the documents of one shard, by inverted lists."""

    def __init__(self, docs: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        terms, counts = zip(*(np.unique(d, return_counts=True) for d in docs))
        sizes = np.array([len(t) for t in terms])
        term, doc = np.concatenate(terms).astype(np.int64), np.repeat(np.arange(len(docs)), sizes)
        count = np.concatenate(counts).astype(np.float64)
        order = np.argsort(term, kind="stable")
        self.terms = terms
        # A term of many documents has a score for each of them in a dense row; the others have inverted lists.
        self.held_by = np.bincount(term, minlength=1)
        self.starts = np.concatenate([[0], np.cumsum(self.held_by)])
        length = np.array([len(d) for d in docs], np.float64)
        weight = np.log1p((len(docs) - self.held_by + 0.5) / (self.held_by + 0.5))
        score = weight[term] * count * (k1 + 1) / (count + k1 * (1 - b + b * length[doc] / length.mean()))
        self.docs, self.scores = doc[order], score[order]
        self.n = len(docs)
        common = np.flatnonzero(self.held_by > max(1, self.n * COMMON))
        self.row = np.full(len(self.held_by), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), self.n), np.float32)
        dense = self.row[term] >= 0
        self.rows[self.row[term[dense]], doc[dense]] = score[dense]

    def neighbours(self, seed: int) -> np.ndarray:
        """Documents that share terms with ``seed``, best first."""
        terms = self.terms[seed].astype(np.int64)
        row = self.row[terms]
        asked = np.zeros(len(self.rows), np.float32)
        asked[row[row >= 0]] = 1
        begin, size = self.starts[terms[row < 0]], self.held_by[terms[row < 0]]
        at = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        total = np.bincount(self.docs[at], self.scores[at], self.n) + asked @ self.rows
        found = np.flatnonzero(total)
        return found[np.argsort(-total[found], kind="stable")]


def fill_windows(docs: list[np.ndarray], window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, end, sequence, offset) that hold every token of ``docs`` once."""
    index, unused = WordIndex(docs), np.ones(len(docs), bool)
    sequence = offset = start = at = 0
    seed, near = -1, iter(())
    while True:
        if seed < 0:
            doc = next((d for d in near if unused[d]), -1)
            if doc < 0:
                while at < len(docs) and not unused[at]:
                    at += 1
                if at == len(docs):
                    return
                doc = at
            unused[doc] = False
            start = 0
        else:
            doc = seed
        if offset == 0:
            near = iter(index.neighbours(doc))
        end = min(len(docs[doc]), start + window - offset)
        yield doc, start, end, sequence, offset
        offset += end - start
        seed, start = (doc, end) if end < len(docs[doc]) else (-1, 0)
        if offset == window:
            sequence, offset = sequence + 1, 0


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces of all rows of ``docs`` (doc_id, text) packed into sequences of WINDOW tokens.

    A document is its ids and END; NULL and empty texts are END alone.  Every id lies in
    exactly one piece.  Rows that repeat an id are packed each for itself.
    """
    def encode(batches):
        encoder = word_encoder(tokenizer)
        for b in text_blocks(batches):
            rows = {"doc_id": b["doc_id"], "doc_tokens": [], "whole": [], "key": [], "rest": []}
            for text in b["text"].to_pylist():
                ids = np.append(encoder.encode(text), np.array([END], encoder.dtype))
                cut = len(ids) // WINDOW * WINDOW
                rows["doc_tokens"].append(len(ids))
                rows["whole"].append([checksum(ids[i:i + WINDOW]) for i in range(0, cut, WINDOW)])
                rows["key"].append(lexical_key(ids))
                rows["rest"].append(ids[cut:].astype("<u4" if encoder.dtype == "<u4" else "<u2").tobytes())
            yield pa.RecordBatch.from_pydict(rows, pa.schema([
                ("doc_id", pa.int64()), ("doc_tokens", pa.int64()), ("whole", pa.list_(pa.int64())),
                ("key", pa.int64()), ("rest", pa.binary())]))

    def pack(batches):
        encoder = word_encoder(tokenizer)
        encoder.chunks.clear()  # a shard's index takes the memory of the words that this process remembers
        first = TaskContext.get().partitionId() << 33
        rows = pa.Table.from_batches(list(batches)).to_pydict() if (batches := list(batches)) else {"doc_id": []}
        out, n = [], first
        for doc_id, size, whole in zip(rows["doc_id"], rows.get("doc_tokens", ()), rows.get("whole", ())):
            for i, crc in enumerate(whole):
                out.append((doc_id, i * WINDOW, WINDOW, crc, size, n, 0))
                n += 1
        left = [(i, np.frombuffer(r, encoder.dtype)) for i, r in enumerate(rows.get("rest", ())) if r]
        if left:
            for d, a, b, sequence, offset in fill_windows([ids for _, ids in left]):
                i, ids = left[d]
                out.append((rows["doc_id"][i], len(rows["whole"][i]) * WINDOW + a, b - a, checksum(ids[a:b]),
                            rows["doc_tokens"][i], n + sequence, offset))
        names = [c.split()[0] for c in PIECES.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] or [pa.array([], pa.int64())] * 7, names)

    encoded = saved(docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, doc_tokens long, whole array<long>, key long, rest binary"), "packing-tokens")
    left = encoded.agg(F.sum(F.col("doc_tokens") % WINDOW)).first()[0] or 0
    return (encoded.repartitionByRange(left // TOKENS_PER_SHARD + 1, "key", F.xxhash64("doc_id", "doc_tokens"))
            .sortWithinPartitions("key", "doc_id", "rest").mapInArrow(pack, PIECES))


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` packed into sequences of lexically close texts."""
    return pack_documents(table(spark, root, "documents"), tokenizer_path())
