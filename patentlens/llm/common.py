"""Small helpers the corpus operators share."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from patentlens.session import saved


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The table ``{data_dir}/{table}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def with_row_keys(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> tuple[DataFrame, bool]:
    """``docs`` with a long ``_row`` that tells all rows apart, and whether it is the id.

    Rows are numbered in order of id, those without one last.  Whole numbers that
    are unique and never NULL serve as they are; else the rows are saved with
    their numbers, as these would change when computed again.
    """
    key = F.col(id_col)
    if isinstance(docs.schema[id_col].dataType, IntegralType):
        if docs.groupBy(key.alias("id")).count().where("id IS NULL OR count > 1").isEmpty():
            return docs.withColumn("_row", key.cast("long")), True
    number = F.monotonically_increasing_id()
    # Text and first number spread rows that share an id over the tasks.
    ordered = docs.withColumn("_row", number).orderBy(key.asc_nulls_last(), F.xxhash64(text_col), "_row")
    return saved(ordered.withColumn("_row", number)), False


def full_text(column: str = "text") -> Column:
    """The whole text; NULL counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of DataFrames that are no longer used.

    It does so whenever the driver collects garbage, which may otherwise be
    long after a large step has ended.
    """
    gc.collect()
    spark._jvm.System.gc()


def text_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of an Arrow string column, NULL as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    return [t or b"" for t in texts.cast(kind).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that Python holds few texts at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of at least two equal values in a sorted array."""
    if len(keys) == 0:
        return
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    for i in np.flatnonzero(np.diff(edges) > 1):
        yield int(edges[i]), int(edges[i + 1])


def whole_groups(batches: Iterator[pa.RecordBatch], key: Callable[[pa.RecordBatch], np.ndarray]) -> Iterator[pa.Table]:
    """Regroup key-sorted batches so that no group is split between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = key(batch)
        if held:
            last = key(held[-1].slice(held[-1].num_rows - 1))[0]
            first = int(np.searchsorted(keys != last, True))
            if first == batch.num_rows:
                held.append(batch)
                continue
            yield pa.Table.from_batches([*held, batch.slice(0, first)])
            batch, keys = batch.slice(first), keys[first:]
        tail = int(np.flatnonzero(keys == keys[-1])[0])
        if tail:
            yield pa.Table.from_batches([batch.slice(0, tail)])
        held = [batch.slice(tail)]
    if held:
        yield pa.Table.from_batches(held)


class WordMemory:
    """Values computed once per word; when room runs out, words not met lately are forgotten.

    Words longer than ``longest`` are not remembered, so the memory is bounded also
    for texts without spaces.
    """

    def __init__(self, compute: Callable[[list], list], room: int = 1_000_000, longest: int = 64):
        self.compute, self.half, self.longest = compute, room // 2, longest
        self.recent: dict = {}
        self.older: dict = {}

    def values(self, words: list) -> list:
        """The value of each word, in order; no value may be None."""
        found = list(map(self.recent.get, words))
        if None not in found:
            return found
        places, at = [], -1
        for _ in range(found.count(None)):
            at = found.index(None, at + 1)
            places.append(at)
        missing = {words[i]: None for i in places}
        if self.older:
            missing = {w: self.older.get(w) for w in missing}
        new = [w for w, value in missing.items() if value is None]
        missing.update(zip(new, self.compute(new)))
        if len(self.recent) + len(missing) > self.half:
            self.recent, self.older = {}, self.recent
        short = max(map(len, missing)) <= self.longest
        self.recent.update(missing if short else {w: value for w, value in missing.items() if len(w) <= self.longest})
        for i in places:
            found[i] = missing[words[i]]
        return found
