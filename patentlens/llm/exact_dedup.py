"""Exact duplicates through a cuckoo-filter index of live text digests.

Texts are equal when they are identical after each run of ASCII white space
becomes one space.  The index is a table with one row per live digest and one
cuckoo filter per bucket of digests.  Inserting a digest asks the filter
first; a hit is verified against the digests stored in the bucket, because
short fingerprints collide.  Digests can be retired (a text that was taken
down), after which the same text counts as new.  A filter that overflows is
rebuilt twice as large from the stored digests.

Copies are counted per scan task before they are shuffled, so a text that a
third of all documents share reaches its bucket as one row per task.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentlens.llm.common import full_text, saved, shuffle_partitions, with_row_keys

# One row per live digest; a row without digest holds the bucket's filter.
INDEX_SCHEMA = "bucket int, digest binary, keep_id long, group_size long, filter binary"
DIGESTS_PER_BUCKET = 50_000
SLOTS = 4
MAX_MOVES = 200


class CuckooFilter:
    """Set membership by 16-bit fingerprints, four per slot group, with deletion."""

    def __init__(self, groups: int = 256, table: bytes | None = None):
        self.table = array("H", table if table is not None else bytes(2 * SLOTS * groups))
        self.mask = len(self.table) // SLOTS - 1

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:8], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, group: int, mark: int) -> int:
        return group ^ (mark * 0x5BD1E995 & self.mask)

    def _put(self, group: int, mark: int) -> bool:
        for i in range(SLOTS * group, SLOTS * group + SLOTS):
            if not self.table[i]:
                self.table[i] = mark
                return True
        return False

    def __contains__(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        t = self.table
        return mark in t[SLOTS * first : SLOTS * first + SLOTS] or mark in t[SLOTS * second : SLOTS * second + SLOTS]

    def insert(self, digest: bytes) -> bool:
        """False when full; some fingerprint is then lost and the filter must be rebuilt."""
        mark, first, second = self._places(digest)
        if self._put(first, mark) or self._put(second, mark):
            return True
        group = second
        for move in range(MAX_MOVES):
            i = SLOTS * group + move % SLOTS
            mark, self.table[i] = self.table[i], mark
            group = self._other(group, mark)
            if self._put(group, mark):
                return True
        return False

    def delete(self, digest: bytes) -> None:
        """Remove one fingerprint of a digest that was inserted before."""
        mark, first, second = self._places(digest)
        for group in (first, second):
            for i in range(SLOTS * group, SLOTS * group + SLOTS):
                if self.table[i] == mark:
                    self.table[i] = 0
                    return


def filter_of(digests: Iterable[bytes], groups: int = 256) -> CuckooFilter:
    """A filter that holds all digests, doubled until none overflows."""
    digests = list(digests)
    while True:
        made = CuckooFilter(groups)
        if all(made.insert(d) for d in digests):
            return made
        groups *= 2


def _smaller(a, b):
    return b if pd.isna(a) else a if pd.isna(b) else min(a, b)


def _update_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    bucket = int(rows["bucket"].iloc[0])
    stored = rows[rows["event"] == "stored"]
    live = {r.digest: [r.keep_id, r.group_size] for r in stored.itertuples() if r.digest is not None}
    tables = [f for f in stored["filter"] if f is not None]
    seen = CuckooFilter(table=tables[0]) if tables else filter_of(live)
    for digest in rows.loc[rows["event"] == "retire", "digest"]:
        if digest in seen and digest in live:
            del live[digest]
            seen.delete(digest)
    for r in rows[rows["event"] == "insert"].itertuples():
        if r.digest in seen and (entry := live.get(r.digest)):
            entry[0], entry[1] = _smaller(entry[0], r.keep_id), entry[1] + r.group_size
            continue
        live[r.digest] = [r.keep_id, r.group_size]
        if not seen.insert(r.digest):
            seen = filter_of(live, 2 * (seen.mask + 1))
    out = pd.DataFrame({
        "bucket": bucket,
        "digest": [*live, None],
        "keep_id": pd.array([*(None if pd.isna(v[0]) else int(v[0]) for v in live.values()), None], "Int64"),
        "group_size": pd.array([*(int(v[1]) for v in live.values()), None], "Int64"),
        "filter": [*[None] * len(live), seen.table.tobytes()],
    })
    return out


def normalised(text: Column) -> Column:
    """Each run of ASCII white space as one space."""
    return F.regexp_replace(text, r"[ \t-\r]+", " ")


def text_digests(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, digest``: the SHA-256 of each whole normalised text (NULL as empty)."""
    return docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.sha2(normalised(full_text(text_col)), 256)).alias("digest"))


def update_index(digests: DataFrame | None, buckets: int, index: DataFrame | None = None, retired: DataFrame | None = None) -> DataFrame:
    """The index after retiring and then inserting digests.

    ``digests`` has ``doc_id, digest``; ``retired`` has ``digest``.  ``index``
    is an earlier result of this function with the same number of buckets.
    ``keep_id`` is the smallest id inserted for a digest since it became live
    (NULL if none had an id) and ``group_size`` the rows inserted.
    """
    bucket = F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket")
    nothing = [F.lit(None).cast("long").alias("keep_id"), F.lit(None).cast("long").alias("group_size")]
    no_filter = F.lit(None).cast("binary").alias("filter")
    parts = []
    if index is not None:
        parts.append(index.select("bucket", "digest", "keep_id", "group_size", "filter", F.lit("stored").alias("event")))
    if retired is not None:
        parts.append(retired.select(bucket, "digest", *nothing, no_filter, F.lit("retire").alias("event")))
    if digests is not None:
        counted = (
            digests.withColumn("task", F.spark_partition_id())
            .groupBy("digest", "task")
            .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        )
        parts.append(counted.select(bucket, "digest", "keep_id", "group_size", no_filter, F.lit("insert").alias("event")))
    if not parts:
        raise ValueError("nothing to index: give digests, an index or retired digests")
    events = parts[0]
    for part in parts[1:]:
        events = events.unionByName(part)
    return events.groupBy("bucket").applyInPandas(_update_bucket, INDEX_SCHEMA)


def bucket_count(digests: DataFrame) -> int:
    """Buckets of about ``DIGESTS_PER_BUCKET`` digests, at least one per shuffle partition."""
    return max(shuffle_partitions(digests.sparkSession), -(-digests.count() // DIGESTS_PER_BUCKET))


def exact_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id, digest, keep_id, group_size, kept``.

    Of equal texts the document with the smallest id is kept.  Empty and NULL
    texts equal each other.  Rows that repeat an id are one document: they
    share its decision.  A document without an id is kept only if no equal
    text has an id.  An empty table gives an empty result; other columns are
    ignored.
    """
    digests = saved(text_digests(docs, text_col, id_col))
    index = update_index(digests, bucket_count(digests)).where("digest IS NOT NULL").select("digest", "keep_id", "group_size")
    return digests.join(index, "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def drop_exact_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row of each text, with all its columns: that of the smallest id, or one without an id if none has any."""
    rows, _ = with_row_keys(docs, text_col, id_col)
    kept = exact_duplicates(rows, text_col, "_row").where("kept").select(F.col("doc_id").alias("_row"))
    return rows.join(kept, "_row", "left_semi").drop("_row")
