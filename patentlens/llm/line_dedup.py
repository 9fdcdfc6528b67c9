"""Repeated and nearly repeated lines, by an exact set-similarity join.

A line is the set of its five-word shingles; a shorter line is one shingle.
Two lines match when the Jaccard similarity of their sets is at least
``SIMILARITY``, and a line is removed when an earlier line matches it.

Equal sets are compared once.  Every set orders its shingles by rarity in the
whole corpus.  Matching sets then share a shingle among the first few of both
(prefix filter), are of similar size (length filter) and have room for enough
shared shingles after the one they meet at (positional filter).  Sketches of
the sets rule out most of the pairs that differ in too many shingles.  Every pair
that passes is verified on the full sets, so no match is left out.

Texts stay where they are: what travels between tasks is one hash per line and,
for each of a set's first shingles, a packed entry.  Only lines that are part of a
pair are read again for their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentlens.llm.common import saved, shuffle_partitions, slices, text_bytes, whole_groups, with_row_keys
from patentlens.llm.decontamination import bound
from patentlens.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Rarity is counted in this many slots of hashed shingles.
SLOTS = 1 << 16
# Bits of a shingle's hash; seven bits of rarity go above them, and then the line's place among those sorted together.
HASH_BITS = 46
LINE_SHIFT = HASH_BITS + 7
SORTED_LINES = 1 << 64 - LINE_SHIFT
# Bytes of text worked on at a time, and entries sent at a time.
CHUNK_BYTES = 1 << 18
SENT_ENTRIES = 1 << 20
# Candidate pairs handed on at a time.
SENT_PAIRS = 1 << 16
# Documents with lines to read again that are broadcast at most; more are joined by a shuffle.
MAX_BROADCAST_ROWS = 2_000_000

# Odd multipliers that join the hashes of words.
NEXT_WORD, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
# Longer words, in bytes, are hashed one by one.
LONG_WORD = 64
# Masks of the first 0 to 8 bytes of eight.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# One of a set's first shingles: its hash, its place in the set, and the set's size, hash and sketch.
ENTRY = np.dtype([("key", "<u4"), ("at", "<u4"), ("n", "<u4"), ("set", "<i8"), ("sketch", "<u8")])


class Sets(NamedTuple):
    """Shingles of several lines, each line's in ascending order from ``starts`` on."""

    doc: np.ndarray
    line: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray

    def hashes(self) -> np.ndarray:
        """A hash of each set, whatever the order of its shingles."""
        return np.add.reduceat(_mixed(self.shingles & np.uint64((1 << HASH_BITS) - 1)), self.starts).view(np.int64)

    def sketches(self) -> np.ndarray:
        """64 bits of each set: each bit is the parity of the shingles that fall on it."""
        return np.bitwise_xor.reduceat(np.uint64(1) << (self.shingles & np.uint64(63)), self.starts)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * MIX
    return x ^ x >> np.uint64(29)


def _word_hashes(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, given by its first byte and its number of bytes."""
    window = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))  # the eight bytes from each place on
    hashes, words, at = sizes.astype(np.uint64), np.arange(len(sizes)), 0
    while len(words) and at < LONG_WORD:
        left = np.minimum(sizes[words] - at, 8)
        hashes[words] = _mixed(hashes[words] * NEXT_WORD ^ window[starts[words] + at] & FIRST_BYTES[left])
        at += 8
        words = words[sizes[words] > at]
    for i in words:
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : starts[i] + sizes[i]])
    return hashes


def _shingles(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of lines of ``sizes`` words, at least one each, and each line's number of them."""
    starts = np.cumsum(sizes) - sizes
    made = np.maximum(sizes - SHINGLE_WORDS + 1, 1)
    first = np.cumsum(made) - made
    short, joined = [], hashes
    for k in range(1, SHINGLE_WORDS):
        lines = np.flatnonzero(sizes == k)
        short.append((first[lines], joined[starts[lines]] + np.uint64(k)))
        joined = joined * NEXT_WORD
        joined[:-k] += hashes[k:]
    found = joined[np.repeat(starts - first, made) + np.arange(int(made.sum()))]
    for places, values in short:
        found[places] = values
    return _mixed(found) >> np.uint64(64 - HASH_BITS), made


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, bytes]]:
    """Document, number of the first line, and some whole lines, which together are all lines.

    Batches hold document, text and, if only some lines are asked for, their numbers.
    """
    for batch in slices(batches):
        chosen = batch.column(2).to_pylist() if batch.num_columns > 2 else [None] * batch.num_rows
        for doc, text, only in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), chosen):
            if only is not None:
                lines = text.split(b"\n")
                yield from ((doc, number, lines[number]) for number in only)
                continue
            number = start = 0
            while 0 <= (end := text.find(b"\n", start + CHUNK_BYTES)):
                yield doc, number, text[start:end]
                number += text.count(b"\n", start, end) + 1
                start = end + 1
            yield doc, number, text[start:] if start else text


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, bytes]]]:
    held, size = [], 0
    for piece in _pieces(batches):
        held.append(piece)
        size += len(piece[2]) + 1
        if size >= CHUNK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def line_sets(batches: Iterator[pa.RecordBatch], rarity: np.ndarray | None = None) -> Iterator[Sets]:
    """The distinct shingles of each line with words, by rarity if given, then by hash."""
    for pieces in _chunks(batches):
        docs, numbers, texts = zip(*pieces)
        data = b"\n".join(texts)
        chars = np.frombuffer(data, np.uint8)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = (chars != 32) & (chars - np.uint8(9) > 4)
        starts, ends = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).T
        if not len(starts):
            continue
        breaks = np.flatnonzero(chars == 10)
        line, words = np.unique(np.searchsorted(breaks, starts), return_counts=True)
        begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
        first = np.searchsorted(breaks, begins)
        piece = np.searchsorted(first, line, "right") - 1
        doc, number = np.array(docs)[piece], (np.array(numbers)[piece] + line - first[piece]).astype(np.int32)
        shingles, made = _shingles(_word_hashes(data, starts, ends - starts), words)
        if rarity is not None:
            shingles |= rarity[shingles & np.uint64(SLOTS - 1)] << np.uint64(HASH_BITS)
        cuts = np.append(0, np.cumsum(made))
        for low in range(0, len(line), SORTED_LINES):
            high = min(len(line), low + SORTED_LINES)
            # With the line in the upper bits, one sort orders all lines.
            found = shingles[cuts[low] : cuts[high]] | np.repeat(np.arange(high - low, dtype=np.uint64), made[low:high]) << np.uint64(LINE_SHIFT)
            found.sort()
            found = found[np.append(True, found[1:] != found[:-1])]
            sizes = np.bincount((found >> np.uint64(LINE_SHIFT)).view(np.int64), minlength=high - low)
            yield Sets(doc[low:high], number[low:high], np.cumsum(sizes) - sizes, sizes, found & np.uint64((1 << LINE_SHIFT) - 1))


def _hashed_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line, set`` of each line with words, and rows with only ``counts``: shingles by slot."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for sets in line_sets(batches):
            counts += np.bincount((sets.shingles & np.uint64(SLOTS - 1)).view(np.int64), minlength=SLOTS)
            columns = [pa.array(sets.doc), pa.array(sets.line), pa.array(sets.hashes()), pa.nulls(len(sets.doc), pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "line", "set", "counts"])
        if counts.any():
            empty = [pa.nulls(1, kind) for kind in (pa.int64(), pa.int32(), pa.int64())]
            yield pa.record_batch([*empty, pa.array([counts.tobytes()], pa.binary())], ["doc_id", "line", "set", "counts"])

    return docs.mapInArrow(compute, "doc_id long, line int, set long, counts binary")


def _rarity(counts: DataFrame) -> np.ndarray:
    """Per slot, how common its shingles are: twice the logarithm of their count."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in slices(batches, 16):
            for part in batch.column(0).to_pylist():
                total += np.frombuffer(part, np.int64)
        slots = np.flatnonzero(total)
        yield pa.record_batch([pa.array(slots), pa.array(total[slots])], ["slot", "n"])

    rarity = np.zeros(SLOTS, np.uint64)
    for slot, n in counts.mapInArrow(add, "slot long, n long").groupBy("slot").agg(F.sum("n")).collect():  # SLOTS rows at most
        rarity[slot] = min(round(2 * np.log2(n)), 127)
    return rarity


def _entries(docs: DataFrame, rarity: np.ndarray, threshold: float, buckets: int) -> DataFrame:
    """``bucket, entries``: the first shingles of each set, dealt out by their hash.

    A set that matches another shares one of these with it.
    """

    def packed(held: list[np.ndarray], dealt: list[np.ndarray]) -> pa.RecordBatch:
        entries, bucket = np.concatenate(held), np.concatenate(dealt)
        order = np.argsort(bucket, kind="stable")
        entries, bucket = entries[order], bucket[order]
        cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        # Byte column by byte column, so that upper bytes compress well.
        parts = [e.view(np.uint8).reshape(len(e), -1).T.tobytes() for e in np.split(entries, cuts[1:])]
        return pa.record_batch([pa.array(bucket[cuts].astype(np.int32)), pa.array(parts, pa.binary())], ["bucket", "entries"])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, dealt, size = [], [], 0
        sent: set[int] = set()
        for sets in line_sets(batches, rarity):
            hashes, sketches = sets.hashes(), sets.sketches()
            # Copies of a line that was just sent add nothing.
            first = {h: i for i, h in enumerate(hashes.tolist()) if h not in sent}
            sent.update(first)
            lines = np.fromiter(first.values(), np.int64, len(first))
            n = sets.sizes[lines]
            prefix = n - np.ceil(threshold * n - 1e-9).astype(np.int64) + 1
            prefix = np.minimum(prefix, n)
            at = np.arange(int(prefix.sum())) - np.repeat(np.cumsum(prefix) - prefix, prefix)
            shingles = sets.shingles[np.repeat(sets.starts[lines], prefix) + at] & np.uint64((1 << HASH_BITS) - 1)
            entries = np.empty(len(at), ENTRY)
            entries["key"], entries["at"] = shingles & np.uint64(0xFFFFFFFF), at
            for name, values in (("n", n), ("set", hashes[lines]), ("sketch", sketches[lines])):
                entries[name] = np.repeat(values, prefix)
            held.append(entries)
            dealt.append((_mixed(shingles) % np.uint64(buckets)).astype(np.min_scalar_type(buckets)))
            size += len(entries)
            if size >= SENT_ENTRIES:
                yield packed(held, dealt)
                held, dealt, size = [], [], 0
                sent.clear()
        if size:
            yield packed(held, dealt)

    return docs.mapInArrow(compute, "bucket int, entries binary")


def _may_match(a: np.ndarray, b: np.ndarray, t: float) -> np.ndarray:
    """Length, positional and sketch filter for entries of two sets with the same shingle.

    Each bit in which two sketches differ stands for a shingle that only one set has.
    """
    n, m, i, j = (x.astype(np.int64) for x in (a["n"], b["n"], a["at"], b["at"]))
    most = np.minimum(i, j) + 1 + np.minimum(n - i - 1, m - j - 1)
    apart = np.bitwise_count(a["sketch"] ^ b["sketch"])
    return (np.minimum(n, m) >= t * np.maximum(n, m) - 1e-9) & ((1 + t) * most >= t * (n + m) - 1e-9) & ((1 + t) * apart <= (1 - t) * (n + m) + 1e-9)


def meeting_pairs(entries: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Different sets, the smaller hash first, that share a shingle and may match."""
    entries = entries[np.argsort(entries["key"])]
    same = entries["key"][1:] == entries["key"][:-1]
    entries = entries[np.append(same, False) | np.append(False, same)]
    entries = entries[np.lexsort((entries["set"], entries["key"]))]
    if not len(entries):
        return
    new = (entries["key"][1:] != entries["key"][:-1]) | (entries["set"][1:] != entries["set"][:-1])
    entries = entries[np.append(True, new)]
    keys = entries["key"]
    ends = np.searchsorted(keys, keys, "right")
    left, step = np.arange(len(entries)), 1
    # Each entry with the next one, then with the one after that, while these have its shingle.
    while len(left := left[left + step < ends[left]]):
        a, b = entries[left], entries[left + step]
        found = _may_match(a, b, threshold)
        if found.any():
            yield a["set"][found], b["set"][found]
        step += 1


def _candidates(entries: DataFrame, threshold: float) -> DataFrame:
    """``a, b``: hashes of every two sets that may match."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0
        for table in whole_groups(batches, lambda batch: batch.column("bucket").to_numpy()):
            buckets = table.column("bucket").to_numpy()
            parts = table.column("entries").to_pylist()
            cuts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])).tolist()
            for start, end in zip(cuts, [*cuts[1:], len(parts)]):
                found = [np.frombuffer(p, np.uint8).reshape(ENTRY.itemsize, -1).T.copy().view(ENTRY).ravel() for p in parts[start:end]]
                for a, b in meeting_pairs(np.concatenate(found), threshold):
                    held.append(np.stack((a, b), axis=1))
                    size += len(a)
                    if size >= SENT_PAIRS:
                        pairs = np.unique(np.concatenate(held), axis=0)
                        yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
                        held, size = [], 0
        if held:
            pairs = np.unique(np.concatenate(held), axis=0)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return entries.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compute, "a long, b long").distinct()


def _full_sets(places: DataFrame, docs: DataFrame) -> DataFrame:
    """``place, s``: the shingles of each line in ``places``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in line_sets(batches):
            shingles = pa.ListArray.from_arrays(pa.array(np.append(sets.starts, len(sets.shingles)).astype(np.int32)), pa.array(sets.shingles.view(np.int64)))
            yield pa.record_batch([pa.array(sets.doc), pa.array(sets.line), shingles], ["doc_id", "line", "s"])

    places = saved(places.groupBy("doc_id").agg(F.collect_list("line").alias("lines")))
    places = F.broadcast(places) if places.count() <= MAX_BROADCAST_ROWS else places
    found = docs.join(places, "doc_id").select("doc_id", "text", "lines").mapInArrow(compute, "doc_id long, line int, s array<long>")
    return found.select(F.struct("doc_id", "line").alias("place"), "s")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs ``first, match`` of lines whose full sets are similar enough."""
    a, b = sets.toDF("first", "a"), sets.toDF("match", "b")
    similar = bound(F.size(F.array_intersect("a", "b")), lambda shared: shared >= threshold * (F.size("a") + F.size("b") - shared) - 1e-9)
    return pairs.join(a, "first").join(b, "match").where(similar).select("first", "match")


def _compared(rows: DataFrame, text_col: str, threshold: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Lines, distinct sets and the links between these, with the key ``_row`` of each document as its id.

    ``set, place`` of every line with words, ``set, first, copies`` with the
    earliest line of each set, and ``first, match`` for every two sets that match,
    the earlier one as ``match``.
    """
    docs = rows.select(F.col("_row").alias("doc_id"), F.col(text_col).alias("text"))
    hashed = saved(_hashed_lines(docs))
    rarity = _rarity(hashed.where("counts IS NOT NULL").select("counts"))
    lines = hashed.where("counts IS NULL").select("set", F.struct("doc_id", "line").alias("place"))
    sets = lines.groupBy("set").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies"))

    pairs = saved(_candidates(_entries(docs, rarity, threshold, 4 * shuffle_partitions(rows.sparkSession)), threshold))
    paired = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    firsts = saved(sets.join(paired, "set").select("set", "first"))
    full = saved(_full_sets(firsts.select("first.*"), docs))
    placed = pairs.join(firsts.toDF("a", "x"), "a").join(firsts.toDF("b", "y"), "b")
    links = saved(_verified(placed.select(F.greatest("x", "y").alias("first"), F.least("x", "y").alias("match")), full, threshold))
    return lines, sets, links


def _repeated(rows: DataFrame, text_col: str, threshold: float) -> DataFrame:
    """The result of ``repeated_lines`` with the key ``_row`` of each document as its id."""
    lines, sets, links = _compared(rows, text_col, threshold)
    matches = links.groupBy("first").agg(F.min("match").alias("match"))
    removed = sets.join(matches, "first", "left").where("copies > 1 OR match IS NOT NULL")
    repeated = lines.join(removed, "set").where("match IS NOT NULL OR place > first")
    match = F.least("match", "first")
    return repeated.select("place.doc_id", "place.line", match["doc_id"].alias("match_doc_id"), match["line"].alias("match_line"))


def _linked(rows: DataFrame, text_col: str, threshold: float) -> DataFrame:
    """The result of ``linked_lines`` with the key ``_row`` of each document as its id."""
    lines, sets, links = _compared(rows, text_col, threshold)
    ends = links.select(F.explode(F.array("first", "match")).alias("first"))
    earlier = links.groupBy("first").agg(F.min("match").alias("match"))
    classes = connected_components(links.toDF("u", "v")).toDF("first", "class")
    found = sets.join(ends.groupBy("first").agg(F.count(F.lit(1)).alias("links")), "first", "left").join(earlier, "first", "left").join(classes, "first", "left")
    found = found.select("set", "first", "match", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("class", "first").alias("class"))
    return lines.join(found, "set").select(
        "place.doc_id", "place.line", F.col("class.doc_id").alias("class_doc_id"), F.col("class.line").alias("class_line"),
        F.col("first.doc_id").alias("same_doc_id"), F.col("first.line").alias("same_line"), "links",
        (F.col("match").isNotNull() | (F.col("place") > F.col("first"))).alias("repeated"),
    )


def _with_ids(found: DataFrame, rows: DataFrame, id_col: str) -> DataFrame:
    """``found`` with the documents' own ids in place of their keys."""
    ids, columns = rows.select(F.col("_row"), F.col(id_col).alias("_id")), found.columns
    for name in [c for c in columns if c.endswith("doc_id")]:
        found = found.withColumnRenamed(name, "_row").join(ids, "_row").drop("_row").withColumnRenamed("_id", name)
    return found.select(columns)


def linked_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", threshold: float = SIMILARITY) -> DataFrame:
    """One row per line with words, with the class of similar lines that it belongs to.

    ``class_doc_id, class_line`` is the earliest line reachable over matches, so
    two lines that match always share a class.  ``same_doc_id, same_line`` is the earliest
    line with the same set of shingles, ``links`` the number of other sets that
    match this one, and ``repeated`` tells whether an earlier line matches.
    Lines, words and documents are those of ``repeated_lines``.
    """
    rows, same = with_row_keys(docs, text_col, id_col)
    found = _linked(rows, text_col, threshold)
    return found if same else _with_ids(found, rows, id_col)


def repeated_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", threshold: float = SIMILARITY) -> DataFrame:
    """One row per line to remove: ``doc_id, line, match_doc_id, match_line``.

    Lines are numbered from 0 and ordered by document id, then number; the
    match is the earliest line of at least ``threshold`` similarity.  Words are
    runs of anything but ASCII white space, so line endings do not count.  Lines
    without words are never removed, NULL texts have no lines with words.
    Every row is a document of its own, also if it repeats an id or has none;
    those without an id come last.
    """
    rows, same = with_row_keys(docs, text_col, id_col)
    found = _repeated(rows, text_col, threshold)
    return found if same else _with_ids(found, rows, id_col)


def drop_repeated_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", threshold: float = SIMILARITY) -> DataFrame:
    """The documents, with all their columns, without the lines to remove."""
    rows, _ = with_row_keys(docs, text_col, id_col)
    found = _repeated(rows, text_col, threshold).groupBy(F.col("doc_id").alias("_row")).agg(F.collect_set("line").alias("_lines"))
    kept = F.filter(F.split(F.col(text_col), "\n"), lambda _, i: ~F.array_contains("_lines", i))
    text = F.when(F.col("_lines").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return rows.join(found, "_row", "left").withColumn(text_col, text).drop("_row", "_lines")
