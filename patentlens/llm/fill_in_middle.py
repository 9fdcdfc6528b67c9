"""Fill-in-middle transformation with content-defined chunks.

A document is cut between tokens into prefix, middle and suffix, which are
written in another order behind sentinels, so that a model trained on plain
text learns to fill gaps.  Tokens need not be listed for that, only counted up
to the cuts.  A rolling hash cuts each text into chunks at places that depend
on the bytes there alone, so texts with common passages have common chunks.
Each task remembers the summary of the chunks it met last, looked up by their
full content: the words in it, and whether it begins and ends inside a word.
Added up, the summaries give a document's tokens and the chunk that holds a cut;
only there words are counted one by one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentlens.llm.common import full_text, slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Bytes the rolling hash looks back, and shortest and longest chunk.
WINDOW, SHORTEST, LONGEST = 16, 64, 2048
# A chunk ends where the hash's top eight bits are zero: about every 256 bytes.
HASH_SHIFT = 24
# Chunks remembered by a task: at most 64 MB.
REMEMBERED = 1 << 15
# Bytes hashed at a time, so that a very long text needs little more memory.
HASHED = 1 << 20

BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 32, 256, np.uint32)
WHITE = frozenset(b" \t\n\v\f\r")
WORD = re.compile(rb"[^ \t-\r]+")


def hash_cuts(text: bytes) -> Iterator[int]:
    """Places right after a byte where the hash of the last bytes is low."""
    for low in range(0, len(text), HASHED):
        seen = max(0, low - WINDOW + 1)
        value = BYTE_VALUES[np.frombuffer(text[seen : low + HASHED], np.uint8)]
        reach = 1
        while reach < WINDOW:
            value[reach:] += value[:-reach] << np.uint32(reach)
            reach *= 2
        yield from (np.flatnonzero(value[low - seen :] >> np.uint32(HASH_SHIFT) == 0) + low + 1).tolist()


def chunk_ends(text: bytes) -> Iterator[int]:
    """The end of each chunk, the text's own last."""
    start = 0
    for cut in hash_cuts(text):
        while cut - start > LONGEST:
            start += LONGEST
            yield start
        if cut - start >= SHORTEST:
            start = cut
            yield start
    while len(text) - start > LONGEST:
        start += LONGEST
        yield start
    if start < len(text):
        yield len(text)


@lru_cache(REMEMBERED)
def summary(chunk: bytes) -> tuple[int, bool, bool]:
    """Words in a chunk, and whether its first and last byte belong to one."""
    return len(chunk.split()), chunk[0] not in WHITE, chunk[-1] not in WHITE


class Tokens:
    """The tokens of a text: words with the white space before them, and white space at the end."""

    def __init__(self, text: bytes):
        self.text = text
        self.starts: list[int] = []
        self.begun: list[int] = []  # words that begin in a chunk or before it
        self.continued: list[bool] = []  # whether a chunk goes on with an earlier word
        words, start, inside = 0, 0, False
        for end in chunk_ends(text):
            count, first, last = summary(text[start:end])
            words += count - (inside and first)
            self.starts.append(start)
            self.begun.append(words)
            self.continued.append(inside and first)
            start, inside = end, last
        self.words = words
        self.count = words + (bool(text) and not inside)

    def end(self, number: int) -> int:
        """Where the first ``number`` tokens end, in bytes."""
        if number == 0:
            return 0
        if number > self.words:
            return len(self.text)
        chunk = bisect_left(self.begun, number)
        before = self.begun[chunk - 1] if chunk else 0
        skipped = number - before - 1 + self.continued[chunk]
        return next(islice(WORD.finditer(self.text, self.starts[chunk]), skipped, None)).end()


def characters(text: bytes) -> int:
    """Code points of UTF-8 text."""
    return len(text.decode("utf-8", "replace"))


def draws(id_col: str, seed: int = 42) -> list[Column]:
    """Four whole numbers below 2**32 that depend on the seed and a document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def transform(
    docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", share: float = 0.5, suffix_first: float = 0.8, seed: int = 42
) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row.

    ``n`` counts the tokens.  About ``share`` of the documents are cut at two
    places drawn evenly; of these, ``suffix_first`` take the form ``spm`` (suffix,
    prefix, middle) and the others ``psm``.  All others stay ``plain``, without
    lengths, as do empty texts and those that hold a sentinel.  A NULL text counts
    as empty.  Rows with one id are cut by the same draws; rows without an id
    share theirs, too.  Other columns are ignored.
    """
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    prefix_mark, suffix_mark, middle_mark = marks
    cut_below, suffix_below = round(100 * share), round(100 * suffix_first)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, *drawn in zip(text_bytes(batch.column(1)), *(c.to_pylist() for c in batch.columns[2:])):
                tokens = Tokens(text)
                n = tokens.count
                if not text or drawn[2] % 100 >= cut_below or any(m in text for m in marks):
                    rows.append((n, "plain", None, None, text))
                    continue
                low, high = (tokens.end(k) for k in sorted(d % (n + 1) for d in drawn[:2]))
                prefix, middle, suffix = text[:low], text[low:high], text[high:]
                if drawn[3] % 100 < suffix_below:
                    form, parts = "spm", (suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle)
                else:
                    form, parts = "psm", (prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle)
                rows.append((n, form, characters(prefix), characters(middle), b"".join(parts)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
            yield pa.record_batch([batch.column(0), *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    drawn = [d.alias(f"_draw{i}") for i, d in enumerate(draws(id_col, seed))]
    chosen = docs.select(F.col(id_col).alias("doc_id"), full_text(text_col).alias("text"), *drawn)
    kind = chosen.schema["doc_id"].dataType.simpleString()
    made = chosen.mapInArrow(compute, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output binary")
    return made.withColumn("output", F.col("output").cast("string"))


def restored(output: str = "output", form: str = "form") -> Column:
    """The document's own text, from the output and its form alone."""
    text, kind = F.col(output), F.col(form)
    body, middle = F.substring_index(text, MIDDLE, 1), F.substring_index(text, MIDDLE, -1)

    def parts(between: str) -> tuple[Column, Column]:
        """The two pieces around a sentinel; the one at the front of the text is as long as any."""
        return F.substr(F.substring_index(body, between, 1), F.lit(len(between) + 1)), F.substring_index(body, between, -1)

    prefix, suffix = parts(SUFFIX)
    psm = F.concat(prefix, middle, suffix)
    suffix, prefix = parts(PREFIX)
    spm = F.concat(prefix, middle, suffix)
    return F.when(kind == "plain", text).when(kind == "psm", psm).otherwise(spm)
