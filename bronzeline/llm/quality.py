"""Rank documents by quality with a Bradley-Terry model.

The model learns from pairs of a good and a bad labelled document: the chance that
the good one wins is the logistic function of the difference of their scores, and
a score is linear in the text's features.  Scores are then shifted so that the
share of labelled documents below KEEP_FROM equals the share labelled bad.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import saved, table, text_blocks

KEEP_FROM = 0.7
#: Most labelled documents to learn from; beyond it, those with the smallest hash of their id.
SAMPLE = 20_000
PAIRS = 100_000
MARKS = "#$%&*|!<>{}~^=@\\"
N_FEATURES = 14


def features(text: str | None) -> np.ndarray:
    """Numbers between about 0 and 3 that describe how a text is written, not what it says.

    Empty, blank and NULL texts have no shares at all, only a length of 0.
    """
    words = (text or "").split()
    out = np.zeros(N_FEATURES)
    if not words:
        return out
    n, chars = len(words), len(text)
    lines = [x for x in text.split("\n") if x]
    shares = [
        sum(map(str.__eq__, words, words[1:])) / n,
        sum(len(w) > 1 and w.isupper() for w in words) / n,
        sum(map(text.count, MARKS)) / n,
        sum(map(str.isdigit, words)) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        1 - len(set(words)) / n,
    ]
    out[:6] = np.minimum(shares, 1)
    out[6:12] = np.sqrt(out[:6])
    out[12] = np.log10(1 + n) / 2
    out[13] = min(3.0, chars / n / 8)
    return out


@dataclass
class RankingModel:
    """Feature weights and the raw score at which documents are worth keeping."""

    weights: np.ndarray
    cut: float = 0.0

    def scores(self, texts) -> np.ndarray:
        """Scores from 0 to 1; KEEP_FROM is the least score of a document worth keeping."""
        if not len(texts):
            return np.zeros(0)
        raw = np.stack([features(t) for t in texts]) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(raw + np.log(KEEP_FROM / (1 - KEEP_FROM)), -500, 500)))


def fit_pairs(x: np.ndarray, good: np.ndarray, seed: int = 0, ridge: float = 1e-3) -> RankingModel:
    """Fit the model on feature rows ``x`` and their labels by Newton's method.

    Without labels of both kinds nothing can be ranked: every text then scores KEEP_FROM.
    """
    rng = np.random.default_rng(seed)
    if good.all() or not good.any():
        return RankingModel(np.zeros(N_FEATURES))
    diff = x[rng.choice(np.flatnonzero(good), PAIRS)] - x[rng.choice(np.flatnonzero(~good), PAIRS)]
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(diff @ w, -500, 500)))
        step = np.linalg.solve((diff * (p * (1 - p))[:, None]).T @ diff / PAIRS + ridge * np.eye(len(w)),
                               diff.T @ (1 - p) / PAIRS - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return RankingModel(w)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> RankingModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) of documents of ``docs``.

    The weights come from at most ``sample`` of them, the cut from all.  Of rows that share
    an id, one counts; an id with differing labels counts as bad.
    """
    labelled = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
                .agg(F.min("quality").cast("long").alias("quality")))
    picked = saved(labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample), "quality-sample")

    def run(batches):
        for b in text_blocks(batches):
            yield pa.RecordBatch.from_pydict({
                "doc_id": b["doc_id"], "quality": b["quality"],
                "x": pa.array([features(t) for t in b["text"].to_pylist()], pa.list_(pa.float64()))})

    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", F.col("quality").cast("long"))
            .mapInArrow(run, "doc_id long, quality long, x array<double>")
            .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.min("x").alias("x")).orderBy("doc_id").collect())
    if not rows:
        return fit_pairs(np.zeros((0, N_FEATURES)), np.zeros(0, bool))
    return with_cut(fit_pairs(np.array([r["x"] for r in rows]), np.array([r["quality"] == 1 for r in rows])), docs, labelled)


def with_cut(model: RankingModel, docs: DataFrame, labelled: DataFrame) -> RankingModel:
    """``model`` with its cut where as large a share of all ``labelled`` (doc_id, quality) lies below as is bad."""
    def run(batches):
        for b in text_blocks(batches):
            raw = [float(features(t) @ model.weights) for t in b["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": b["doc_id"], "raw": pa.array(raw, pa.float64())})

    # Texts are scored where they lie, and only their scores are joined.
    scored = saved(docs.select("doc_id", "text").mapInArrow(run, "doc_id long, raw double").join(labelled, "doc_id")
                   .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.min("raw").alias("raw")), "quality-labelled")
    bad = 1 - scored.agg(F.avg("quality")).first()[0]
    return RankingModel(model.weights, scored.agg(F.percentile_approx("raw", bad, 1_000_000)).first()[0])


def score_documents(docs: DataFrame, model: RankingModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its score and whether it reaches KEEP_FROM."""
    def run(batches):
        for b in text_blocks(batches):
            scores = model.scores(b["text"].to_pylist())
            yield pa.RecordBatch.from_pydict({"doc_id": b["doc_id"], "score": pa.array(scores, pa.float64()),
                                              "predicted": pa.array((scores >= KEEP_FROM).astype("int32"))})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def keep_good(docs: DataFrame, model: RankingModel) -> DataFrame:
    """The rows of ``docs`` whose text reaches KEEP_FROM, unchanged."""
    def run(batches):
        for b in text_blocks(batches):
            yield b.filter(pa.array(model.scores(b["text"].to_pylist()) >= KEEP_FROM, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of all ids that the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every whole text of ``documents``, learned from ``labels`` outside the held-out quarter."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return (score_documents(docs, model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))
