"""Stretches of text that repeat a phrase over and over, found by recompression.

A text's words become numbers.  Blocks of one number and then pairs of unlike
numbers are replaced by new numbers, in turns, until each text is a single one.
Equal stretches are replaced alike but for a few numbers at their ends, so the
levels of this grammar tell in a logarithmic number of steps how far two places
of a text agree, forwards or backwards, and exactly.

In a stretch of period q, words q apart are equal.  Such a stretch is long enough
to cover a point of a grid that is three periods wide, so asking at every grid
point of every period how far it agrees with the place one period later finds all
of them, after a number of questions near n log n for n words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentlens.llm.common import slices, text_bytes

# A run has at least this many words and repeats its period at least so often.
LEAST_WORDS, LEAST_TIMES = 6, 4
# Texts are compressed together until they have this many bytes, and grid points asked together.
GROUP_BYTES, GRID_POINTS = 1 << 20, 1 << 20

RUNS = "array<struct<start: long, length: long, period: long>>"


class Level(NamedTuple):
    """Numbers of one level and how they make up those of the next."""

    numbers: np.ndarray
    start: np.ndarray  # where each number of the next level starts here, and the end
    parent: np.ndarray  # the number of the next level that holds each one
    second: np.ndarray | None  # for pairs: numbers that never come first; None for blocks

    def left(self, at: np.ndarray, way: int) -> np.ndarray:
        """How many numbers of its block lie from each place on, itself included."""
        if way > 0:
            return self.start[self.parent[at] + 1] - at
        return at - self.start[self.parent[at]] + 1


def _named(first: np.ndarray, other: np.ndarray, base: int) -> tuple[np.ndarray, int]:
    """A number from ``base`` on for each distinct combination, and the next free number."""
    kinds, names = np.unique(first.astype(np.int64) << 32 | other.astype(np.int64), return_inverse=True)
    return names + base, base + len(kinds)


def _level(numbers: np.ndarray, begins: np.ndarray, second: np.ndarray | None) -> Level:
    start = np.append(np.flatnonzero(begins), len(numbers)).astype(np.int32)
    return Level(numbers, start, (np.cumsum(begins) - 1).astype(np.int32), second)


class Grammar:
    """Levels over a sequence in which every number from ``fence`` on occurs once and parts two texts.

    The sequence starts and ends with such a number.
    """

    def __init__(self, numbers: np.ndarray, fence: int):
        free = fence_end = int(numbers.max()) + 1
        numbers = numbers.astype(np.int32)
        self.levels: list[Level] = []
        while True:
            apart = np.concatenate(([True], numbers[1:] != numbers[:-1]))
            if not apart.all():
                level = _level(numbers, apart, None)
                self.levels.append(level)
                numbers, sizes = numbers[level.start[:-1]], np.diff(level.start)
                many = sizes > 1
                numbers[many], free = _named(numbers[many], sizes[many], free)
            inner = (numbers < fence) | (numbers >= fence_end)
            if not (inner[1:] & inner[:-1]).any():
                return
            # Each number is dealt to the first or second places of pairs, anew on each level.
            mixed = (numbers.astype(np.uint64) + np.uint64(len(self.levels) << 32)) * np.uint64(0x9E3779B97F4A7C15)
            second = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63) == 1
            paired = np.concatenate(([False], ~second[:-1] & second[1:] & inner[:-1] & inner[1:]))
            level = _level(numbers, ~paired, second)
            self.levels.append(level)
            ends = np.flatnonzero(paired)
            made = numbers[level.start[:-1]]
            made[level.parent[ends]], free = _named(numbers[ends - 1], numbers[ends], free)
            numbers = made

    def agree(self, i: np.ndarray, j: np.ndarray, way: int = 1) -> np.ndarray:
        """How many numbers are equal, pair by pair, from ``i`` and ``j`` on (``way`` 1) or back (-1).

        ``i`` and ``j`` lie apart in one text or on the number next to it.
        """
        a, b = i.copy(), j.copy()
        rising, unlike = np.arange(len(i)), []
        for level in self.levels:
            x, y = a[rising], b[rising]
            up = level.numbers[x] == level.numbers[y]
            step = up.astype(np.int64)
            if level.second is None:
                left_x, left_y = level.left(x, way), level.left(y, way)
                step *= np.minimum(left_x, left_y)
                up &= left_x == left_y
            else:
                # A number that may belong to a pair begun outside is stepped over.
                step *= level.second[x] == (way > 0)
            x, y = x + way * step, y + way * step
            a[rising], b[rising] = np.where(up, level.parent[np.where(up, x, 0)], x), np.where(up, level.parent[np.where(up, y, 0)], y)
            unlike.append(rising[~up])
            rising = rising[up]
        falling = rising
        for level, met in zip(reversed(self.levels), reversed(unlike)):
            x, y = a[falling], b[falling]
            x, y = (level.start[x], level.start[y]) if way > 0 else (level.start[x + 1] - 1, level.start[y + 1] - 1)
            step = (level.numbers[x] == level.numbers[y]).astype(np.int64)
            if level.second is None:
                step *= np.minimum(level.left(x, way), level.left(y, way))
            a[falling], b[falling] = x + way * step, y + way * step
            falling = np.concatenate((falling, met))
        return np.abs(a - i)


def grid(words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to look at in a text, in portions.

    A run of period q and length m has m - q places that equal the one q later,
    so points that far apart, for the shortest run, miss none.
    """
    periods = np.arange(1, words // LEAST_TIMES + 1)
    if words < LEAST_WORDS or not len(periods):
        return
    widths = np.maximum(LEAST_WORDS, LEAST_TIMES * periods) - periods
    points = (words - periods - 1) // widths + 1
    portion = np.cumsum(points) // GRID_POINTS
    for part in range(portion[-1] + 1):
        low, high = np.searchsorted(portion, [part, part + 1])
        if low == high:
            continue
        count = points[low:high]
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        yield place * np.repeat(widths[low:high], count), np.repeat(periods[low:high], count)


def find_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For each list of words its runs as rows of start, length and period, by start, then period.

    A run is a stretch whose words equal those one smallest period later, at
    least ``LEAST_TIMES`` periods and ``LEAST_WORDS`` words long, and longest for
    its period.
    """
    sizes = np.array([len(t) for t in texts])
    joined = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
    words, fence = joined.indices.to_numpy(zero_copy_only=False).astype(np.int64), len(joined.dictionary)
    ends = np.cumsum(sizes)
    numbers = np.concatenate(([fence], np.insert(words, ends, fence + 1 + np.arange(len(texts)))))
    first = ends - sizes + np.arange(len(texts)) + 1
    found = [[], []]
    for low, size in zip(first.tolist(), sizes.tolist()):
        for places, periods in grid(size):
            alike = numbers[low + places] == numbers[low + places + periods]
            found[0].append(low + places[alike])
            found[1].append(periods[alike])
    none = np.empty((0, 3), np.int64)
    if not any(map(len, found[0])):
        return [none] * len(texts)
    place, period = map(np.concatenate, found)
    grammar = Grammar(numbers, fence)
    runs = []
    for low in range(0, len(place), GRID_POINTS):
        p, q = place[low : low + GRID_POINTS], period[low : low + GRID_POINTS]
        back = grammar.agree(p - 1, p + q - 1, -1)
        length = back + grammar.agree(p, p + q) + q
        long = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * q)
        runs.append(np.unique(np.stack((p - back, length, q), 1)[long], axis=0))
    # Sorted by start, length and period: the first of each stretch has its smallest period.
    rows = np.unique(np.concatenate(runs), axis=0)
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    rows = rows[fresh]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
    cuts = np.searchsorted(rows[:, 0], first)
    parts = np.split(rows, cuts[1:])
    return [part - [low, 0, 0] for part, low in zip(parts, first)]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, each run cut down to its first period."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    start, length, period = runs.T
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def _groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in order, in groups of about ``GROUP_BYTES``."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def collapse_runs(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, runs, collapsed`` for every row: its runs, and the text with each cut down to one period.

    Words are stretches of anything but ASCII white space, counted from 0.  A
    NULL, empty or blank text has no runs and collapses to an empty text.
    Rows without an id and rows that share one are treated like any other; other
    columns are ignored.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs, texts = [], []
            for group in _groups(text_bytes(batch.column(1))):
                words = [t.split() for t in group]
                found = find_runs(words)
                runs += found
                texts += map(collapsed, words, found)
            offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
            fields = [pa.array(c) for c in np.concatenate(runs).T] if runs else [pa.array([], pa.int64())] * 3
            listed = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.record_batch([batch.column(0), listed, pa.array(texts, pa.binary())], ["doc_id", "runs", "collapsed"])

    chosen = docs.select(F.col(id_col).alias("doc_id"), text_col)
    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(compute, f"doc_id {kind}, runs {RUNS}, collapsed binary").withColumn("collapsed", F.col("collapsed").cast("string"))
