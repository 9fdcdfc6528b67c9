"""Where two search words stand closest together in a patent's description."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _places(text: str, word: str) -> Iterator[tuple[int, int]]:
    """Start and end of every occurrence of a word, overlapping ones included."""
    at = text.find(word)
    while at >= 0:
        yield at, at + len(word)
        at = text.find(word, at + 1)


def shortest_passage(text: str, word_a: str, word_b: str) -> str:
    """The shortest stretch of ``text`` that holds both words, which it must hold; of equal ones the first in order.

    It runs between neighbouring occurrences: any other in between would give a
    shorter one.
    """
    if word_a == word_b:
        return word_a
    places = sorted((*place, word) for word in (word_a, word_b) for place in _places(text, word))
    found = [(start, max(end, next_end)) for (start, end, word), (_, next_end, other) in zip(places, places[1:]) if word != other]
    length = min(end - start for start, end in found)
    return min(text[start:end] for start, end in found if end - start == length)


def closest_passages(detail: DataFrame, word_a: str = "cache", word_b: str = "coherency") -> DataFrame:
    """``patent_id, passage, length``: each patent's shortest passage that holds both words, shortest first.

    Words are literal and case-sensitive and may be parts of longer words.  A
    passage lies within one description text.  Spark selects the texts that hold
    both words; only these reach Python.
    """
    if not word_a or not word_b:
        raise ValueError("both search words need at least one character")

    @F.pandas_udf("string")
    def passage(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shortest_passage(text, word_a, word_b))

    text = F.col("description_text")
    found = detail.where(text.contains(word_a) & text.contains(word_b)).select("patent_id", passage(text).alias("passage"))
    best = F.min(F.struct(F.char_length("passage").cast("long").alias("length"), "passage")).alias("best")
    return found.groupBy("patent_id").agg(best).select("patent_id", "best.passage", "best.length").orderBy("length", "patent_id")
