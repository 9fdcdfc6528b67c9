"""Toxicity scores from a sparse logistic regression trained by FTRL-proximal.

Features are the distinct hashed words, word stems (their first bytes, which
inflected forms share), word pairs and skip-grams (pairs with one word between)
of the whole text.  Every coordinate has its own learning
rate, and L1 regularisation leaves most weights at exactly zero, so the
model is a few thousand (index, weight) pairs at most ``2 ** bits`` in number,
small enough to send to every executor.  Scores start from the share of toxic
labels, so that a text without words gets that share.

Training fits a bounded sample: at most ``max_documents`` labelled documents,
those with the smallest hash of their id.  Scoring covers every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentlens.llm.common import full_text, slices, text_bytes

BITS = 20
MAX_DOCUMENTS = 12_000
EPOCHS = 5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 3.0, 1.0
THRESHOLD = 0.3
STEM_BYTES = 4

# ASCII punctuation and control characters separate words.
SEPARATORS = bytes(i if i >= 128 or chr(i).isalnum() else 32 for i in range(256))


@dataclass(frozen=True)
class Model:
    """Weights that are not zero, by feature index, and the log odds without any."""

    index: np.ndarray
    weight: np.ndarray
    prior: float
    bits: int = BITS

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << self.bits)
        out[self.index] = self.weight
        return out


def held_out(id_col: str) -> Column:
    """A fixed quarter of the ids, for measuring accuracy on unseen documents."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def features(text: bytes, bits: int = BITS) -> np.ndarray:
    """Sorted distinct indices of a UTF-8 text's features."""
    words = text.lower().translate(SEPARATORS).split()
    one = np.fromiter(map(crc32, words), np.uint64, len(words)) * np.uint64(0x9E3779B97F4A7C15)
    stem = np.fromiter((crc32(w[:STEM_BYTES]) for w in words), np.uint64, len(words)) * np.uint64(0xD6E8FEB86659FD93)
    two = one[:-1] * np.uint64(3) + one[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    skip = one[:-2] * np.uint64(5) + one[2:] * np.uint64(0x165667B19E3779F9)
    hashed = np.concatenate((one, stem, two, skip)) >> np.uint64(64 - bits)
    return np.unique(hashed).astype(np.int64)


def log_odds(toxic: int, others: int) -> float:
    """Smoothed, and low when there are no labels at all."""
    return float(np.log((toxic + 0.1) / (others + 1)))


def _fit(examples: list[tuple[np.ndarray, int]], prior: float, bits: int) -> tuple[np.ndarray, np.ndarray]:
    z, n = np.zeros(1 << bits), np.zeros(1 << bits)

    def weights(i: np.ndarray) -> np.ndarray:
        zi = z[i]
        w = -np.sign(zi) * np.maximum(np.abs(zi) - L1, 0) / ((BETA + np.sqrt(n[i])) / ALPHA + L2)
        return w

    for _ in range(EPOCHS):
        for i, label in examples:
            w = weights(i)
            gradient = 1 / (1 + np.exp(-np.clip(prior + w.sum(), -35, 35))) - label
            rate_step = (np.sqrt(n[i] + gradient * gradient) - np.sqrt(n[i])) / ALPHA
            z[i] += gradient - rate_step * w
            n[i] += gradient * gradient
    every = np.flatnonzero(np.abs(z) > L1)
    return every, weights(every)


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    text_col: str = "text",
    id_col: str = "doc_id",
    max_documents: int = MAX_DOCUMENTS,
    bits: int = BITS,
) -> Model:
    """Fit the model to labelled documents (1 toxic, 0 not; NULL labels are left out).

    Without any labelled document nothing counts as toxic.
    """
    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"), F.xxhash64(id_col).alias("_order"))
        .orderBy("_order", "_id", "_label")
        .limit(max_documents)
    )
    # At most max_documents rows, so this side may be broadcast.
    sample = docs.select(F.col(id_col).alias("_id"), full_text(text_col).alias("_text")).join(F.broadcast(chosen), "_id")

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            found = pa.array([features(t, bits) for t in text_bytes(b.column("_text"))], pa.list_(pa.int64()))
            yield pa.record_batch([b.column("_order"), b.column("_label"), found], ["place", "label", "features"])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "label"], kind="stable")
        prior = log_odds(int(rows["label"].sum()), int((rows["label"] == 0).sum()))
        index, weight = _fit(list(zip(rows["features"], rows["label"])), prior, bits)
        return pd.DataFrame({"index": [-1, *index], "weight": [prior, *weight]})

    prepared = sample.mapInArrow(prepare, "place long, label int, features array<long>")
    fitted = prepared.withColumn("model", F.lit(1)).groupBy("model").applyInPandas(fit, "index long, weight double").toPandas()
    index, weight = fitted["index"].to_numpy(np.int64), fitted["weight"].to_numpy(np.float64)
    return Model(index[1:], weight[1:], float(weight[0]) if len(weight) else log_odds(0, 0), bits)


def score(model: Model, text: Column) -> Column:
    """The probability that the whole text is toxic; an empty text has the share of toxic labels."""
    sent: list[np.ndarray] = []

    def compute(texts: pa.Array) -> pa.Array:
        if not sent:
            sent.append(model.dense())
        sums = np.array([model.prior + sent[0][features(t, model.bits)].sum() for t in text_bytes(texts)])
        return pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return F.arrow_udf(compute, "double")(text)


def score_documents(
    docs: DataFrame, model: Model, text_col: str = "text", id_col: str = "doc_id", threshold: float = THRESHOLD
) -> DataFrame:
    """``doc_id, score, predicted`` for every row; ``predicted`` is 1 from ``threshold`` on."""
    scored = docs.select(F.col(id_col).alias("doc_id"), score(model, full_text(text_col)).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return docs.where(score(model, full_text(text_col)) < threshold)
