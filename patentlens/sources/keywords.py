"""Keyword-pair lists.

A keyword list is a text file named after a research class code (for
example ``R01A01.txt``) with one ``wordA,wordB`` pair per line.  Lines are
taken as the pair jobs always read them: one leading byte-order mark and one
trailing carriage return are removed; ``wordA`` is the text before the first
ASCII comma (the whole line if there is none); ``wordB`` is the text between
the first and second comma (the rest of the line if there is no second), NULL
when the line has no comma.  Nothing is trimmed or case-folded, a full-width
comma is ordinary text, and fields after the second are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlens.sources.csv import file_name


def clean_line(value: Column | str) -> Column:
    """Line with one leading U+FEFF and one trailing CR removed."""
    v = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(F.regexp_replace(v, r"^\uFEFF", ""), r"\r\z", "")


def split_pair(line: Column) -> tuple[Column, Column]:
    """(wordA, wordB) of a cleaned line."""
    fields = F.split(line, ",", -1)
    return F.get(fields, 0), F.get(fields, 1)


def parse_keyword_lines(lines: DataFrame) -> DataFrame:
    """``list_name, line_no, value`` rows to ``list_name, line_no, wordA, wordB``.

    Every input line gives one output row, blank and repeated lines included.
    """
    line = clean_line("value")
    word_a, word_b = split_pair(line)
    return lines.select("list_name", "line_no", word_a.alias("wordA"), word_b.alias("wordB"))


def read_keyword_files(spark: SparkSession, path: str) -> DataFrame:
    """Read keyword list files into ``list_name, line_no, value`` lines.

    Each file (a short list of pairs) is read whole, split at ``\\n`` and
    numbered from 1; a final line break does not add an empty line.  The
    list name is the file's base name without extension, or the
    ``list_name=...`` folder the file sits in when the lists are stored
    partitioned by name.
    """
    raw = spark.read.text(path, wholetext=True)
    base = F.regexp_replace(file_name(), r"\.[^.]*$", "")
    name = F.col("list_name").cast("string") if "list_name" in raw.columns else base
    files = raw.select(name.alias("list_name"), F.regexp_replace("value", r"\n\z", "").alias("text"))
    return files.select(
        "list_name",
        F.posexplode(F.split("text", "\n", -1)).alias("pos", "value"),
    ).select("list_name", (F.col("pos") + 1).alias("line_no"), "value")


def pair_table(lines: DataFrame, by_list: bool = False) -> DataFrame:
    """Distinct pairs of parsed lines with ``n_lines``, the times each is listed.

    A pair listed twice counts twice in every pair count, so the repeat
    number travels with the pair instead of duplicating rows.
    """
    keys = (["list_name"] if by_list else []) + ["wordA", "wordB"]
    return parse_keyword_lines(lines).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_lines"))
