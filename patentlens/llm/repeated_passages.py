"""Removal of byte passages that occur earlier in the corpus.

Every suffix of a document counts by its first ``LENGTH`` bytes, and a suffix is
repeated when an earlier one starts with the same bytes.  Finding them means
sorting all suffixes, which is done in blocks, one bucket of suffixes at a time:

1.  Only suffixes at the places of a difference cover modulo ``PERIOD`` are sorted
    first, by fewer bytes.  The cover has a pair of places for every distance,
    so two equal passages always have a cover place at the same offset,
    with at least ``SAMPLE`` equal bytes after it.
2.  A suffix whose cover places are all unique cannot be repeated.  The others
    are sorted by all ``LENGTH`` bytes; the ties tell the repeated suffixes.

Only ties matter, not the order between different strings, so buckets are sorted
by fingerprints of the bytes.  Where a tie removes text, 79 bits are sent, and the
bucket stands for others: with four buckets for each split of the input, the odds
of a single chance match are below one in a thousand even among 10**13 strings.
Suffixes travel between tasks as compressed
arrays of fingerprint, document and position, never with their text.  Documents
equal to an earlier one are settled beforehand.  Each task settles the repeats
among its own documents before it sends what is left, so a passage that a third
of all documents share costs one entry per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentlens.llm.common import full_text, release_shuffles, saved, shuffle_partitions, slices, text_bytes, whole_groups, with_row_keys

LENGTH = 100
# Every distance modulo 57 is the difference of two of these places.
COVER, PERIOD = (0, 1, 3, 13, 32, 36, 43, 52), 57
# Bytes of each fingerprint that are sent to find candidates, and to find repeats.
# A chance match among candidates only costs time.
CANDIDATE_KEY, EXACT_KEY = 4, 10
# Suffixes sent at a time, and bytes of text hashed at a time.
SENT_SUFFIXES = 1 << 21
HASHED_BYTES = 1 << 20
# Spans of this size in total are broadcast at most; larger ones are joined by a shuffle.
MAX_BROADCAST_BYTES = 32 << 20

# Odd multipliers of the two halves of a fingerprint.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
ENTRY = np.dtype([("key", "<u8"), ("check", "<u8"), ("doc", "<i8"), ("at", "<u4")])
STEPS = ("doc", "at")


def _widths(key_bytes: int) -> tuple[tuple[str, int], ...]:
    """The bytes of each field that are sent, for fingerprints of ``key_bytes``."""
    return ("key", min(8, key_bytes)), ("check", max(0, key_bytes - 8)), ("doc", 8), ("at", 4)


def _powers(base: int) -> np.ndarray:
    factors = np.full(HASHED_BYTES + LENGTH, base & (1 << 64) - 1, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def fingerprints(data: np.ndarray, length: int, base: int = BASES[0]) -> np.ndarray:
    """A 64-bit fingerprint of the ``length`` bytes from each position on."""
    if base not in _POWERS:
        _POWERS[base] = _powers(base), _powers(pow(base, -1, 1 << 64))
    up, down = _POWERS[base]
    out = []
    for start in range(0, max(0, len(data) - length + 1), HASHED_BYTES):
        part = data[start : start + HASHED_BYTES + length - 1]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * down[: len(part)], dtype=np.uint64)))
        found = (sums[length:] - sums[:-length]) * up[: len(part) - length + 1]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        out.append(found ^ found >> np.uint64(32))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def cover_places(size: int, sample: int) -> np.ndarray:
    """Cover places that have ``sample`` bytes after them in a text of ``size`` bytes."""
    places = (np.arange(0, max(size, 1), PERIOD)[:, None] + np.array(COVER)).ravel()
    return places[places + sample <= size]


def merged(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The union of half-open intervals with ascending starts, as pairs."""
    if not len(starts):
        return np.empty((0, 2), "<u4")
    reach = np.maximum.accumulate(ends)
    new = np.concatenate(([True], starts[1:] > reach[:-1]))
    last = np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)
    return np.stack((starts[new], reach[last]), axis=1).astype("<u4")


def _columns(entries: np.ndarray, key_bytes: int) -> bytes:
    """Entries packed byte column by byte column and compressed.

    Of documents and positions the steps from one entry to the next are kept, which
    are small in order of place and take little more than a byte together.
    """
    parts = []
    for name, width in _widths(key_bytes):
        column = np.ascontiguousarray(entries[name])
        if name in STEPS:
            column = np.diff(column, prepend=column.dtype.type(0))
        parts.append(column.view(np.uint8).reshape(len(entries), -1)[:, :width].T.tobytes())
    return len(entries).to_bytes(4, "little") + pa.Codec("zstd", 1).compress(b"".join(parts), asbytes=True)


def _dealt(entries: np.ndarray, buckets: np.ndarray, key_bytes: int) -> pa.RecordBatch:
    """Entries by bucket, packed in the order given."""
    order = np.argsort(buckets.astype(np.min_scalar_type(int(buckets.max()))), kind="stable")
    entries, buckets = entries[order], buckets[order]
    cuts = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1])))
    parts = [_columns(e, key_bytes) for e in np.split(entries, cuts[1:])]
    return pa.record_batch([pa.array(buckets[cuts].astype(np.int32)), pa.array(parts, pa.binary())], ["bucket", "entries"])


def _unpacked(parts: list[bytes], key_bytes: int) -> np.ndarray:
    out = []
    for data in parts:
        size = int.from_bytes(data[:4], "little")
        plain = pa.Codec("zstd").decompress(memoryview(data)[4:], size * (key_bytes + 12), asbytes=True)
        columns = np.frombuffer(plain, np.uint8).reshape(key_bytes + 12, size).T
        part, at = np.zeros(size, ENTRY), 0
        for name, width in _widths(key_bytes):
            whole = np.zeros((len(columns), part[name].itemsize), np.uint8)
            whole[:, :width] = columns[:, at : at + width]
            column = whole.view(part[name].dtype).ravel()
            part[name] = np.cumsum(column, dtype=column.dtype) if name in STEPS else column
            at += width
        out.append(part)
    return np.concatenate(out)


def _ties(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each entry shares its fingerprint with another, and with one at an earlier place."""
    keys = np.ascontiguousarray(entries["key"])
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    tied = order[np.append(same, False) | np.concatenate(([False], same))]
    tied = tied[np.lexsort((entries["at"][tied], entries["doc"][tied], entries["check"][tied], keys[tied]))]
    equal = (keys[tied[1:]] == keys[tied[:-1]]) & (entries["check"][tied[1:]] == entries["check"][tied[:-1]])
    shared, later = np.zeros((2, len(entries)), bool)
    later[tied[1:][equal]] = True
    shared[tied[1:][equal]] = shared[tied[:-1][equal]] = True
    return shared, later


# From a text and its spans: both halves of the fingerprints of its chosen suffixes, and their places.
Suffixes = Callable[[bytes, object], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _sent(docs: DataFrame, suffixes: Suffixes, buckets: int, key_bytes: int) -> DataFrame:
    """Each document's chosen suffixes, dealt into buckets by key.

    ``docs`` has ``doc_id, text, spans``.  Of equal suffixes in one task the
    earliest is sent to its bucket; the later ones are settled and go to their
    document's bucket, numbered from ``buckets`` on, with the key 1.  The earliest
    then has the key's lowest bit set, to say that it is not unique.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            entries = np.concatenate(held)
            held.clear()
            if not len(entries):
                return
            shared, later = _ties(entries)
            entries["key"] = entries["key"] & ~np.uint64(1) | shared
            first, rest = entries[~later], entries[later]
            # Buckets go by bits that are not sent, so that they tell more strings apart.
            yield _dealt(first, ((first["key"] ^ first["check"]) >> np.uint64(40)) % np.uint64(buckets), key_bytes)
            if len(rest):
                rest["key"], rest["check"] = 1, 0
                yield _dealt(rest, buckets + rest["doc"] % buckets, key_bytes)

        for batch in slices(batches, 64):
            for doc_id, text, spans in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), batch.column(2).to_pylist()):
                keys, checks, at = suffixes(text, spans)
                found = np.empty(len(keys), ENTRY)
                found["key"], found["check"], found["doc"], found["at"] = keys, checks, doc_id, at
                held.append(found)
                size += len(found)
                if size >= SENT_SUFFIXES:
                    yield from flush()
                    size = 0
        if held:
            yield from flush()

    return docs.select("doc_id", "text", "spans").mapInArrow(send, "bucket int, entries binary")


def _buckets_of(data: DataFrame, buckets: int) -> DataFrame:
    """One task for each suffix bucket, or for each bucket of documents."""
    return data.repartitionById(buckets, F.col("bucket") % buckets).sortWithinPartitions("bucket")


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    return whole_groups(batches, lambda b: b.column("bucket").to_numpy())


def _repeated(
    docs: DataFrame,
    suffixes: Suffixes,
    before: int,
    after: int,
    with_first: bool,
    key_bytes: int,
    buckets: int,
) -> DataFrame:
    """``doc_id, spans``: the bytes from ``before`` before to ``after`` after each repeated suffix.

    ``with_first`` also takes the earliest of equal suffixes.
    """
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_bucket(batches):
            for bucket, parts in groupby(zip(table.column("bucket").to_pylist(), table.column("entries").to_pylist()), itemgetter(0)):
                packed = [data for _, data in parts]
                if bucket >= buckets:
                    yield pa.record_batch([pa.array([bucket] * len(packed), pa.int32()), pa.array(packed, pa.binary())], ["bucket", "entries"])
                    continue
                entries = _unpacked(packed, key_bytes)
                known = (entries["key"] & np.uint64(1)).astype(bool)
                entries["key"] &= ~np.uint64(1)
                shared, later = _ties(entries)
                found = entries[shared | known if with_first else later]
                if len(found):
                    found["key"], found["check"] = 1, 0
                    yield _dealt(found, buckets + found["doc"] % buckets, key_bytes)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_bucket(batches):
            found = _unpacked(table.column("entries").to_pylist(), key_bytes)
            found = found[np.lexsort((found["at"], found["doc"]))]
            cuts = np.flatnonzero(np.concatenate(([True], found["doc"][1:] != found["doc"][:-1])))
            spans = []
            for part in np.split(found["at"].astype(np.int64), cuts[1:]):
                spans.append(merged(np.maximum(part - before, 0), part + after).tobytes())
            yield pa.record_batch([pa.array(found["doc"][cuts]), pa.array(spans, pa.binary())], ["doc_id", "spans"])

    ties = _buckets_of(_sent(docs, suffixes, buckets, key_bytes), buckets).mapInArrow(sort, "bucket int, entries binary")
    return saved(_buckets_of(ties, buckets).mapInArrow(gather, "doc_id long, spans binary"))


def _small(df: DataFrame, size: Column) -> DataFrame:
    """``df`` with a broadcast hint if ``size`` bytes a row make it small enough for every executor."""
    return F.broadcast(df) if (df.agg(F.sum(size)).first()[0] or 0) <= MAX_BROADCAST_BYTES else df


def _copies(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, spans``: documents equal to an earlier one, and all their bytes as a span.

    Texts shorter than ``length`` have no string to remove and are left out.
    """
    long = docs.where(F.octet_length("text") >= length)
    digests = saved(long.select("doc_id", F.octet_length("text").alias("size"), F.sha2("text", 256).alias("digest")))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            spans = [np.array([0, n], "<u4").tobytes() for n in b.column(1).to_pylist()]
            yield pa.record_batch([b.column(0), pa.array(spans, pa.binary())], ["doc_id", "spans"])

    later = digests.join(first, "digest").where("doc_id > first").select("doc_id", "size")
    return saved(later.mapInArrow(whole, "doc_id long, spans binary"))


def repeated_spans(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """``doc_id, text, spans`` for every document.

    ``spans`` holds start and end of each run of bytes to remove, as little-endian
    unsigned 32-bit pairs; NULL if there is none.  A byte is removed when it
    lies in a string of ``length`` bytes that also starts earlier, in a
    document of smaller id or further to the front of the same one.  Strings are
    judged on the given texts and do not cross documents.  ``text`` is never NULL.
    Every row is a document of its own, also if it repeats an id or has none;
    those without an id come last.
    """
    sample = length - PERIOD + 1
    if not PERIOD <= length <= LENGTH:
        raise ValueError(f"the length must be from {PERIOD} to {LENGTH}")
    rows, _ = with_row_keys(docs, text_col, id_col)
    docs = rows.select(F.col("_row").alias("doc_id"), F.col(id_col).alias("id"), full_text(text_col).alias("text"))

    def covered(text: bytes, _: object) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = cover_places(len(text), sample)
        return fingerprints(np.frombuffer(text, np.uint8), sample)[at], np.zeros(len(at), np.uint64), at

    def candidates(text: bytes, spans: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, found = np.frombuffer(text, np.uint8), []
        for start, end in np.frombuffer(spans, "<u4").reshape(-1, 2).tolist():
            halves = [fingerprints(data[start : end + length - 1], length, base) for base in BASES]
            found.append((*halves, np.arange(start, start + len(halves[0]), dtype=np.uint64)))
        return tuple(map(np.concatenate, zip(*found)))

    size = F.octet_length("spans") + 24
    # Four buckets for each split of the scan, since its suffixes take more room than its text.
    buckets = max(shuffle_partitions(docs.sparkSession), 4 * docs.rdd.getNumPartitions())
    copies = _copies(docs, length)
    others = docs.join(_small(copies.select("doc_id"), F.lit(16)), "doc_id", "left_anti").withColumn("spans", F.lit(None).cast("binary"))
    possible = _repeated(others, covered, PERIOD - 1, 1, True, CANDIDATE_KEY, buckets)
    release_shuffles(docs.sparkSession)  # the candidates are saved, and the next step needs the room
    removed = _repeated(docs.join(_small(possible, size), "doc_id"), candidates, 0, length, False, EXACT_KEY, buckets)
    return docs.join(_small(removed.unionByName(copies), size), "doc_id", "left").select(F.col("id").alias("doc_id"), "text", "spans")


def kept_bytes(text: bytes, spans: bytes | None) -> bytes:
    """The text without its removed spans."""
    if not spans:
        return text
    edges = [0, *np.frombuffer(spans, "<u4").tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeated(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """``doc_id, text, spans, kept``: ``kept`` is what stays of each text, as bytes.

    A removed span may begin or end within a character.
    """
    cut = F.arrow_udf(lambda t, s: pa.array(list(map(kept_bytes, text_bytes(t), s.to_pylist())), pa.binary()), "binary")
    return repeated_spans(docs, text_col, id_col, length).withColumn("kept", cut("text", "spans"))
