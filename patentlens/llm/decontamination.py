"""Benchmark items hidden in training texts, found with SimHash windows.

A document is compared with a benchmark item through windows of the item's
own length in words.  Only windows that share a word shingle with an item can be
similar to it, so windows are laid where a shared shingle puts the item's
start.  Each window gets a SimHash fingerprint.  Fingerprints are looked
up byte by byte: two of them that differ in at most ``RADIUS`` of 64 bits differ
in at most two bits in at least one of their eight bytes, so storing every item
under all byte values within two bits finds each such pair.  What is found is
verified by the exact similarity of the weighted shingles, a shingle's weight
being the number of times it occurs.

Everything runs as DataFrame expressions inside Spark's own engine.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentlens.llm.common import full_text, saved, with_row_keys

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Eight bytes with at most two differing bits each, or seven with two and one with more.
RADIUS = 23
# Shingles of the benchmark that are broadcast at most, at 24 bytes each; more are joined by a shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use).getItem(0)


def shingles(word_list: Column, size: int) -> Column:
    """The hash of every ``size`` words in order; empty if there are fewer words."""

    def hashed(h: Column) -> Column:
        starts = F.slice(h, 1, F.greatest(F.size(h) - size + 1, F.lit(0)))
        return F.transform(starts, lambda first, i: F.xxhash64(first, *[F.get(h, i + k) for k in range(1, size)]))

    return bound(F.transform(word_list, lambda w: F.xxhash64(w)), hashed)


def fingerprint(hashes: Column) -> Column:
    """SimHash: a bit is set when more than half of the shingles have it set."""

    def bits(h: Column) -> Column:
        def add(found: Column, bit: Column) -> Column:
            on = 2 * F.size(F.filter(h, lambda x: F.getbit(x, bit) == 1)) > F.size(h)
            return found.bitwiseOR(F.when(on, F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long")))

        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), add)

    return bound(hashes, bits)


def counted(hashes: Column) -> Column:
    """The n-th occurrence of a shingle as an element of its own, so that sets respect weights."""
    return bound(F.array_sort(hashes), lambda h: F.transform(h, lambda x, i: F.xxhash64(x, i - F.array_position(h, x))))


def similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two counted shingle columns."""
    return bound(F.size(F.array_intersect(a, b)), lambda shared: shared / (F.size(a) + F.size(b) - shared))


def _few(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if it is small enough for every executor."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def _byte(fingerprint_col: Column, i: int) -> Column:
    return F.shiftrightunsigned(fingerprint_col, 8 * i).bitwiseAND(255).cast("int")


def _matches(docs: DataFrame, items: DataFrame, size: int, threshold: float) -> DataFrame:
    """Windows similar to items whose shingles have ``size`` words."""
    items = saved(items.withColumn("shingles", shingles(F.col("words"), size)).drop("words"))
    items = items.withColumn("fingerprint", fingerprint(F.col("shingles"))).withColumn("item_shingles", counted(F.col("shingles")))
    texts = docs.select("doc_id", shingles(words(F.col("text")), size).alias("shingles"))

    places = items.select("length", F.posexplode("shingles").alias("offset", "shingle")).distinct()
    hits = texts.select("doc_id", F.posexplode("shingles").alias("at", "shingle"), F.size("shingles").alias("n")).join(_few(places), "shingle")
    latest = F.greatest(F.col("n") - (F.col("length") - size + 1), F.lit(0))
    start = F.least(F.greatest(F.col("at") - F.col("offset"), F.lit(0)), latest)
    windows = hits.groupBy("doc_id").agg(F.collect_set(F.struct(start.alias("start"), "length")).alias("windows"))

    cut = F.slice("shingles", F.col("window.start") + 1, F.col("window.length") - size + 1)
    found = (
        docs.join(windows, "doc_id")
        .select("doc_id", shingles(words(F.col("text")), size).alias("shingles"), F.explode("windows").alias("window"))
        .select("doc_id", "window.start", "window.length", cut.alias("shingles"))
        .withColumn("print", fingerprint(F.col("shingles")))
        .withColumn("window_shingles", counted(F.col("shingles")))
    )
    near = F.array(*[F.lit(sum(1 << b for b in bits)) for n in range(3) for bits in combinations(range(8), n)])
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("place"), _byte(F.col("fingerprint"), i).alias("value")) for i in range(8)]))
    index = (
        items.select("item_id", "length", "fingerprint", "item_shingles", keys.alias("key"), near.alias("near"))
        .select("item_id", "length", "fingerprint", "item_shingles", "key.place", "key.value", F.explode("near").alias("change"))
        .select("item_id", "length", "fingerprint", "item_shingles", "place", F.col("value").bitwiseXOR(F.col("change")).alias("value"))
    )
    bytes_of = F.explode(F.array(*[F.struct(F.lit(i).alias("place"), _byte(F.col("print"), i).alias("value")) for i in range(8)]))
    met = (
        found.select("doc_id", "start", "length", "print", "window_shingles", bytes_of.alias("key"))
        .select("doc_id", "start", "length", "print", "window_shingles", "key.place", "key.value")
        .join(index, ["length", "place", "value"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("fingerprint"))) <= RADIUS)
    )
    verified = met.withColumn("similarity", similarity("window_shingles", "item_shingles")).where(F.col("similarity") >= threshold)
    return verified.select("doc_id", "item_id", "similarity", "start", "length")


def _contaminated(rows: DataFrame, benchmark: DataFrame, text_col: str, threshold: float, shingle_words: int) -> DataFrame:
    """The result of ``contaminated`` with the key ``_row`` of each document as its id."""
    items = saved(
        benchmark.select("item_id", words(full_text()).alias("words")).where(F.size("words") > 0).withColumn("length", F.size("words"))
    )
    docs = rows.select(F.col("_row").alias("doc_id"), full_text(text_col).alias("text"))
    size = F.least("length", F.lit(shingle_words))
    found = None
    # At most shingle_words rows: one, unless the benchmark has very short items.
    for row in items.select(size.alias("size")).distinct().orderBy("size").collect():
        part = _matches(docs, items.where(size == row["size"]), row["size"], threshold)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.limit(0).select("doc_id", F.lit(0).cast(benchmark.schema["item_id"].dataType).alias("item_id"), F.lit(0.0).alias("similarity"), F.lit(0).alias("start"), F.lit(0).alias("length"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"), "length")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.start")).alias("start"), "best.length"
    )


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    threshold: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """One row per document and benchmark item it contains.

    ``doc_id, item_id, similarity, start, length``: the most similar window,
    as its first word's position and its number of words.  ``benchmark`` has
    ``item_id, text``.  An item shorter than a shingle is one shingle of its own
    length; items without words match nothing.  NULL texts count as empty.
    Every row is a document of its own, also if it repeats an id or has none.
    """
    rows, same = with_row_keys(docs, text_col, id_col)
    found = _contaminated(rows, benchmark, text_col, threshold, shingle_words)
    if same:
        return found
    ids = rows.select("_row", F.col(id_col).alias("id"))
    return found.join(ids, found["doc_id"] == ids["_row"]).select(F.col("id").alias("doc_id"), "item_id", "similarity", "start", "length")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    rows, _ = with_row_keys(docs, text_col, id_col)
    found = _contaminated(rows, benchmark, text_col, SIMILARITY, SHINGLE_WORDS).select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(found, "_row", "left_anti").drop("_row")
