"""Near-duplicates by SimHash fingerprints and pigeonhole blocks.

A fingerprint has a bit set when more than half of the text's word shingles
have it set in their XXH64 hash.  Two fingerprints link when they differ in at
most ``max_distance`` bits.  Cut into ``blocks`` pieces, such a pair agrees in
at least ``blocks - max_distance`` whole pieces, so every linked pair meets
under some choice of that many pieces.  Fingerprints are dealt out by each
choice, compared bit by bit where they meet, and each meeting passes on only a
star per linked set, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentlens.llm.common import runs, saved, slices, text_bytes, whole_groups, with_row_keys
from patentlens.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCKS = 6
SEED = 42
# Shingles hashed at a time, so that a very long text needs no more memory.
CHUNK = 1 << 16

# Row b holds the eight bits of byte value b.
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a UTF-8 text; zero when it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    total = len(words) - size + 1
    counts = np.zeros((8, 256), np.int64)
    for low in range(0, total, CHUNK):
        high = min(total, low + CHUNK)
        pairs = zip(starts[low:high].tolist(), ends[low + size - 1 : high + size - 1].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in pairs), np.uint64, high - low)
        places = hashes.view(np.uint8).reshape(-1, 8) + (np.arange(8) << 8)
        counts += np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    bits = (counts @ BYTE_BITS).ravel() * 2 > total
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed long) of each whole text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch.column(1))], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)).mapInArrow(compute, "doc_id long, fingerprint long")


def block_masks(blocks: int = BLOCKS, max_distance: int = MAX_DISTANCE) -> list[int]:
    """Bit masks of every choice of ``blocks - max_distance`` pieces, as signed longs."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    pieces = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(pieces, blocks - max_distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_sets(values: np.ndarray, max_distance: int) -> np.ndarray:
    """For each distinct fingerprint the index of its set's first member.

    Sets grow by comparing one member at a time with those not yet reached.
    """
    root = np.arange(len(values))
    rest = np.arange(len(values))
    while len(rest):
        first, rest = rest[0], rest[1:]
        reached = [first]
        while reached and len(rest):
            near = np.bitwise_count(values[rest] ^ values[reached.pop()]) <= max_distance
            found, rest = rest[near], rest[~near]
            root[found] = first
            reached.extend(found.tolist())
    return root


def near_duplicate_sets(
    prints: DataFrame, max_distance: int = MAX_DISTANCE, blocks: int = BLOCKS
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``doc_id, fingerprint``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included.  Equal fingerprints are one node, however many documents
    have them.  Rows without an id link nothing; they take the component of
    their fingerprint, or NULL if no other document has it.
    """
    if not 0 <= max_distance < blocks:
        raise ValueError("the number of blocks must exceed the distance")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("rep"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, lambda b: b.column("block").to_numpy()):
            block, values, reps = (table.column(c).to_numpy() for c in ("block", "fingerprint", "rep"))
            u, v = [], []
            for a, b in runs(block):
                order = np.argsort(reps[a:b])
                ids = reps[a:b][order]
                root = linked_sets(values[a:b][order].view(np.uint64), max_distance)
                member = np.flatnonzero(root != np.arange(b - a))
                u.append(ids[member])
                v.append(ids[root[member]])
            if u:
                yield pa.record_batch([pa.array(np.concatenate(u)), pa.array(np.concatenate(v))], ["u", "v"])

    choices = F.array(*[
        F.struct(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))).alias("block")) for i, m in enumerate(block_masks(blocks, max_distance))
    ])
    edges = (
        classes.where("rep IS NOT NULL")
        .select("fingerprint", "rep", F.explode(choices).alias("c"))
        .select("c.block", "fingerprint", "rep")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(meet, "u long, v long")
    )
    sets = connected_components(edges)
    named = classes.join(sets, classes["rep"] == sets["node"], "left").select(
        "fingerprint", F.coalesce("component", "rep").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(
    docs: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text of fewer words than a shingle is one shingle; a text without words
    (NULL too) has fingerprint zero and links like any other.  Repeated rows
    stay repeated.  An empty table gives an empty result.
    """
    return near_duplicate_sets(saved(fingerprints(docs, text_col, id_col, shingle_words)), max_distance)


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The document with the smallest id of each near-duplicate set, with all its columns.

    Of rows that share the smallest id one stays; a row without an id stays only
    if no other in its set has one.
    """
    rows, _ = with_row_keys(docs, text_col, id_col)
    dropped = near_duplicates(rows, text_col, "_row").where("doc_id <> component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").drop("_row")
