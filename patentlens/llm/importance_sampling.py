"""Selecting documents that resemble a target, by importance resampling.

Two generative models over hashed n-grams (words, punctuation marks and pairs of
them) are counted: one from target documents and one from all raw
documents.  A document's importance weight is the ratio of its probability
under the two.  Adding Gumbel noise to the log weights and keeping the ``k``
largest draws ``k`` documents without replacement in proportion to their
weights.

The raw model counts every document.  The target model counts a bounded
sample: at most ``MAX_TARGET_DOCUMENTS``, those with the smallest hash of their id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentlens.llm.common import full_text, saved, slices, text_bytes

BITS = 14
MAX_TARGET_DOCUMENTS = 50_000
FRACTION = 0.8
BINS = 4096
# Few enough keys to order on the driver.
MAX_COLLECTED_KEYS = 10_000
TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")


def ngram_counts(text: bytes, bits: int = BITS) -> np.ndarray:
    """How often each hashed n-gram occurs in a UTF-8 text."""
    tokens = TOKEN.findall(text)
    one = np.fromiter(map(crc32, tokens), np.uint64, len(tokens)) * np.uint64(0x9E3779B97F4A7C15)
    two = one[:-1] * np.uint64(3) + one[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    places = np.concatenate((one, two)) >> np.uint64(64 - bits)
    return np.bincount(places.astype(np.int64), minlength=1 << bits)


def log_ratios(docs: DataFrame, target_ids: DataFrame, bits: int = BITS) -> np.ndarray:
    """Per hashed n-gram, the log of its target probability over its raw probability.

    ``docs`` has ``doc_id, text``; ``target_ids`` has ``doc_id``.  Counts are
    smoothed by one, so that without target documents all ratios follow the raw
    model alone.
    """
    order = F.xxhash64("doc_id")
    chosen = target_ids.where("doc_id IS NOT NULL").distinct().orderBy(order, "doc_id").limit(MAX_TARGET_DOCUMENTS)
    # At most MAX_TARGET_DOCUMENTS ids, so this side may be broadcast.
    marked = docs.join(F.broadcast(chosen.withColumn("target", F.lit(True))), "doc_id", "left").select("text", F.coalesce("target", F.lit(False)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(1 << bits, np.int64), np.zeros(1 << bits, np.int64)
        for batch in slices(batches):
            for text, wanted in zip(text_bytes(batch.column(0)), batch.column(1).to_pylist()):
                found = ngram_counts(text, bits)
                raw += found
                if wanted:
                    target += found
        yield pa.record_batch([pa.array(np.arange(1 << bits)), pa.array(raw), pa.array(target)], ["ngram", "raw", "target"])

    counted = marked.mapInArrow(count, "ngram long, raw long, target long").groupBy("ngram").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    found = counted.toPandas().set_index("ngram").reindex(range(1 << bits), fill_value=0) + 1  # one row per hashed n-gram
    return (np.log(found["target"] / found["target"].sum()) - np.log(found["raw"] / found["raw"].sum())).to_numpy(np.float64)


def kth_largest(values: DataFrame, column: str, k: int) -> float | None:
    """The exact k-th largest value, narrowed down by histograms; None if there are fewer."""
    low, high, total = values.agg(F.min(column), F.max(column), F.count(column)).first()
    if k < 1 or total < k:
        return None
    inside = values.select(F.col(column).alias("v")).where("v IS NOT NULL")
    while low < high and total > MAX_COLLECTED_KEYS:
        width = (high - low) / BINS
        bin_of = F.least(F.floor((F.col("v") - low) / width), F.lit(BINS - 1))
        bins = inside.groupBy(bin_of.alias("bin")).agg(F.count("v").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        for row in sorted(bins.collect(), key=lambda r: -r["bin"]):
            if k <= row["n"]:
                break
            k -= row["n"]
        low, high, total = row["low"], row["high"], row["n"]
        inside = inside.where(F.col("v").between(low, high))
    if low == high:
        return low
    return sorted((r[0] for r in inside.collect()), reverse=True)[k - 1]


def gumbel(id_column: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends on the id and the seed alone."""
    uniform = (F.pmod(F.xxhash64(id_column, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def resample(
    docs: DataFrame, target_ids: DataFrame, fraction: float = FRACTION, text_col: str = "text", id_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """``doc_id, log_weight, key`` of the sampled documents: ``fraction`` of all rows.

    ``target_ids`` has a column ``doc_id``.  Empty and NULL texts have log weight
    zero.  Repeated rows have equal keys and are drawn together, so that
    ties at the end may add rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), full_text(text_col).alias("text"))
    ratios = log_ratios(texts, target_ids)

    def weigh(found: pa.Array) -> pa.Array:
        return pa.array([float(ngram_counts(t) @ ratios) for t in text_bytes(found)], pa.float64())

    weighed = texts.select("doc_id", F.arrow_udf(weigh, "double")("text").alias("log_weight"))
    keyed = saved(weighed.withColumn("key", F.col("log_weight") + gumbel(F.col("doc_id"), seed)))
    last = kth_largest(keyed, "key", round(fraction * keyed.count()))
    return keyed.where(F.lit(False) if last is None else F.col("key") >= last)
