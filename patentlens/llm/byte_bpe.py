"""Byte-level BPE: whole texts to token ids and back to bytes.

A text is cut into pre-tokens by a split pattern and each pre-token is merged
by rank, lowest rank first and leftmost among equals.  Candidate merges wait in
a queue with one bucket of positions per rank; a hierarchical bitmap over the
ranks finds the lowest occupied bucket in a few find-first-set steps.  A merge
only touches its two neighbours, and entries that a neighbour's merge made
stale are skipped when they come up, so a pre-token of a million bytes costs
little more per byte than a short one.

Each Python worker remembers the ids of the words it has seen, up to a fixed
number, so common words are merged once.
"""

from __future__ import annotations

import re
from array import array
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentlens.llm.common import WordMemory, slices, text_bytes

# Contractions, words, numbers and symbols with one leading space, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space next to other white space: only then can a pre-token cross " ".
SPACE_RUN = re.compile(r"\s | \s|^ | $")
# Pre-tokens of up to this many bytes are merged without a queue.
SHORT_PIECE = 32
# Words that a worker remembers; they take about 250 bytes each.
REMEMBERED_WORDS = 300_000


class RankQueue:
    """Positions by rank, lowest rank first, then lowest position.

    Bit r of ``groups[g]`` is set while rank ``256 * g + r`` has positions, and
    bit g of ``top`` while ``groups[g]`` is not zero.
    """

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.groups = [0] * (ranks // 256 + 1)
        self.top = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        self.groups[rank >> 8] |= 1 << (rank & 255)
        self.top |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, int]:
        """The next rank and position; the queue must not be empty."""
        top = self.top
        g = (top & -top).bit_length() - 1
        group = self.groups[g]
        first = group & -group
        rank = g << 8 | first.bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        del self.buckets[rank]
        self.groups[g] = group = group ^ first
        if not group:
            self.top = top & (top - 1)
        return rank, bucket[0]


class Encoder:
    """Encodes words by a table of ranks; a token's id is its rank."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {b64decode(token): int(rank) for token, rank in lines}
        size = max(self.ranks.values(), default=0) + 1
        self.tokens: list[bytes | None] = [None] * size
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.queue = RankQueue(size)
        self.split = regex.compile(pattern).findall
        self.words = WordMemory(self._encode_words, REMEMBERED_WORDS)

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(piece) <= SHORT_PIECE:
            return self._merge_short(piece)
        rank_of, queue = self.ranks.get, self.queue
        push, pop, buckets = queue.push, queue.pop, queue.buckets
        n = len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        waiting: list[int | None] = [None] * (n + 1)
        for i in range(n - 1):
            rank = rank_of(piece[i : i + 2])
            if rank is not None:
                waiting[i] = rank
                push(rank, i)
        while buckets:
            rank, i = pop()
            if waiting[i] != rank:
                continue
            middle = after[i]
            end = after[middle]
            waiting[middle] = None
            after[i], before[end] = end, i
            waiting[i] = rank = rank_of(piece[i : after[end]]) if end < n else None
            if rank is not None:
                push(rank, i)
            left = before[i]
            if left >= 0:
                waiting[left] = rank = rank_of(piece[left:end])
                if rank is not None:
                    push(rank, left)
        out, i = [], 0
        while i < n:
            out.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return out

    def _merge_short(self, piece: bytes) -> list[int]:
        """The same for a few bytes, where looking through all pairs costs less than a queue."""
        rank_of, none = self.ranks.get, len(self.tokens)
        cuts = list(range(len(piece) + 1))
        pairs = [rank_of(piece[i : i + 2], none) for i in range(len(piece) - 1)]
        while pairs and (lowest := min(pairs)) < none:
            i = pairs.index(lowest)
            del pairs[i], cuts[i + 1]
            if i < len(pairs):
                pairs[i] = rank_of(piece[cuts[i] : cuts[i + 2]], none)
            if i:
                pairs[i - 1] = rank_of(piece[cuts[i - 1] : cuts[i + 1]], none)
        return [self.ranks[piece[a:b]] for a, b in pairwise(cuts)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        out = []
        for word in words:
            pieces = self.split(word)
            if len(pieces) > 1:
                out.append(b"".join(self.words.values(pieces)))
            else:
                out.append(array("i", self.merge(word.encode())).tobytes())
        return out

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as native 32-bit integers."""
        if not text:
            return b""
        if SPACE_RUN.search(text):
            words = self.split(text)
        else:  # every pre-token lies within one word and the space before it
            first, *rest = text.split(" ")
            words = [first, *(" " + w for w in rest)]
        return b"".join(self.words.values(words))


@lru_cache(maxsize=2)
def encoder(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Encoder:
    """One encoder per worker process, kept between tasks."""
    return Encoder(rank_file, pattern)


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as f:
        return f.read()


def encode(docs: DataFrame, ranks: bytes, text_col: str = "text", id_col: str = "doc_id", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``id_col, token_ids`` for every row: the ids of the whole text, without special tokens.

    A NULL or empty text has no ids.  Rows with NULL or repeated ids are
    encoded like any other.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = encoder(ranks, pattern)
        for batch in slices(batches):
            parts = [made.encode(t.decode("utf-8", "replace")) for t in text_bytes(batch.column(1))]
            ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), np.int32)))
            yield pa.record_batch([batch.column(0), ids], [id_col, "token_ids"])

    chosen = docs.select(id_col, text_col)
    return chosen.mapInArrow(compute, f"`{id_col}` {chosen.schema[id_col].dataType.simpleString()}, token_ids array<int>")


def decode(tokens: DataFrame, ranks: bytes, id_col: str = "doc_id") -> DataFrame:
    """``id_col, token_ids, bytes``: the bytes that each row's ids stand for.

    An id outside the vocabulary is an error.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = encoder(ranks).tokens.__getitem__
        for batch in slices(batches):
            texts = [b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else b"" for ids in batch.column(1)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.binary())], [id_col, "token_ids", "bytes"])

    chosen = tokens.select(id_col, "token_ids")
    kind = chosen.schema[id_col].dataType.simpleString()
    return chosen.mapInArrow(compute, f"`{id_col}` {kind}, token_ids array<int>, bytes binary")
