"""Keyword-pair matching over text, built from equi-joins on word hits.

Matching a keyword against text is a substring test, so it has no join key:
the direct plan (every text row against every keyword line, with two or four
tests each) costs rows x lines x text length.  The plan here looks for each
distinct word once per text, and only once overall:

1. ``word_hits``: each text row is searched where it is read (no shuffle of
   text).  Reports on one keyword list test substrings against the broadcast
   keyword table; reports on all lists at once, with hundreds of words, make one
   multi-pattern automaton pass per text.  Which of the two a report uses is
   fixed by the report, never by the size of its input.
2. Hits are counted per row key (patent id + text hashes) and word.  A row holds
   a word once, so the count is the number of identical rows, and the text
   is read only once.
3. Pairs meet rows through the hits: a row's words are gathered into one set for
   pairs that need both words, or each hit joined to the pairs of its word.
4. Counts are sums of ``n_lines * weight``: how often the pair is listed
   times how many joined input rows the key stands for.

Matching is case-sensitive substring search; unless ``literal`` is set, '_'
in a word stands for any one character and '%' for any run.
"""

from __future__ import annotations

import importlib.util
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from patentlens.functions.text import like_pattern
from patentlens.operators.joins import bounded_broadcast_parts


def pair_words(pairs: DataFrame) -> DataFrame:
    """Distinct non-NULL words of a pair table, as column ``word``."""
    return (
        pairs.select(F.col("wordA").alias("word"))
        .unionByName(pairs.select(F.col("wordB").alias("word")))
        .where(F.col("word").isNotNull())
        .distinct()
    )


def keyword_table(words: DataFrame, literal: bool = False) -> DataFrame:
    """Distinct non-NULL words with what matching each one needs, computed once per word.

    ``wild`` marks words whose '_' or '%' act as wildcards; ``pattern`` is
    their LIKE pattern; ``anchor`` is their longest literal part, which any
    matching text must contain, so the pattern is only evaluated on texts
    that hold the anchor.  Other words are matched by plain substring search.
    """
    w = F.col("word")
    wild = F.lit(False) if literal else (w.contains("_") | w.contains("%"))
    longest_part = F.aggregate(
        F.split(w, "[_%]", -1), F.lit(""), lambda acc, x: F.when(F.length(x) > F.length(acc), x).otherwise(acc)
    )
    return (
        words.select("word").where(w.isNotNull()).distinct()
        .select("word", wild.alias("wild"), like_pattern(w).alias("pattern"),
                F.when(wild, longest_part).otherwise(F.lit("")).alias("anchor"))
    )


def _holds(text, kw: DataFrame):
    """The text holds the keyword row of ``kw`` (see :func:`keyword_table`); never NULL."""
    test = F.when(kw["wild"], text.contains(kw["anchor"]) & F.like(text, kw["pattern"])).otherwise(
        text.contains(kw["word"])
    )
    return F.coalesce(test, F.lit(False))


def like_regex(word: str) -> str:
    """Regular expression found in a text exactly when ``text LIKE '%word%'`` holds.

    '_' stands for any one character and '%' for any run (line breaks
    included, as in Spark's LIKE); every other character is literal.
    """
    return "".join("." if ch == "_" else ".*" if ch == "%" else re.escape(ch) for ch in word)


def _automaton_matcher(
    entries: list[tuple[str, bool, str, str]], key_cols: Sequence[str], text_cols: Sequence[str], rows_at_once: int = 128
):
    """Per-partition function: ``(key..., word)`` for each keyword found in a row.

    ``entries`` are ``(word, wild, anchor, regex)`` rows: the keyword table
    with each wildcard word's :func:`like_regex`.  The function refers to
    nothing but these values, so workers need no copy of this package.  An
    Aho-Corasick automaton over the literal words and the wildcard words'
    anchors finds every occurrence of all of them in one pass over each
    text, instead of one substring search per word.  A wildcard word is then
    checked with its pattern only in texts holding its anchor (or in every
    text when it has no literal part).  The automaton is built once per
    partition from the shipped list.  Hits are handed on after every
    ``rows_at_once`` texts.
    """

    if importlib.util.find_spec("ahocorasick") is None:
        raise ImportError("reports on all keyword lists need the package pyahocorasick, here and on every executor")

    def run(batches):
        import re as regex

        import ahocorasick
        import pandas as pd

        literal, by_anchor, unanchored = set(), {}, []
        for word, wild, anchor, pattern in entries:
            if not wild:
                literal.add(word)
            elif anchor:
                by_anchor.setdefault(anchor, []).append((word, regex.compile(pattern, regex.DOTALL)))
            else:
                unanchored.append((word, regex.compile(pattern, regex.DOTALL)))
        automaton = ahocorasick.Automaton()
        for key in literal | by_anchor.keys():
            automaton.add_word(key, key)
        if len(automaton):
            automaton.make_automaton()
        # A text can hold every keyword, so the hits of a whole batch may be many times its rows.
        for pdf in (batch.iloc[i : i + rows_at_once] for batch in batches for i in range(0, len(batch), rows_at_once)):
            texts = [pdf[c].tolist() for c in text_cols]
            rows, found_words = [], []
            for i in range(len(pdf)):
                found = set()
                for column in texts:
                    text = column[i]
                    if text is None:
                        continue
                    seen = {k for _, k in automaton.iter(text)} if len(automaton) else set()
                    found |= seen & literal
                    for k in seen:
                        found.update(w for w, rx in by_anchor.get(k, ()) if w not in found and rx.search(text))
                    found.update(w for w, rx in unanchored if w not in found and rx.search(text))
                rows.extend([i] * len(found))
                found_words.extend(found)
            out = pdf[list(key_cols)].iloc[rows].reset_index(drop=True)
            out["word"] = pd.Series(found_words, dtype=object)
            yield out

    return run


def _automaton_hits(texts: DataFrame, key_cols, table: DataFrame, text_cols) -> DataFrame:
    """Hits of non-empty keywords found by automaton, in size-checked parts of the keyword table."""
    schema = StructType([texts.schema[c] for c in key_cols] + [StructField("word", StringType())])
    out = None
    for part in bounded_broadcast_parts(table.select("word", "wild", "anchor"), key="word"):
        entries = [(r.word, r.wild, r.anchor, like_regex(r.word) if r.wild else "") for r in part.collect()]
        h = texts.mapInPandas(_automaton_matcher(entries, list(key_cols), list(text_cols)), schema)
        out = h if out is None else out.unionByName(h)
    return out


def _scan_hits(texts: DataFrame, key_cols, table: DataFrame, text_cols) -> DataFrame:
    """Hits of keyword rows tested against every text (broadcast nested loop join)."""
    out = None
    for part in bounded_broadcast_parts(table, key="word"):
        cond = _holds(texts[text_cols[0]], part)
        for c in text_cols[1:]:
            cond = cond | _holds(texts[c], part)
        h = texts.join(part, cond, "inner").select(*key_cols, "word")
        out = h if out is None else out.unionByName(h)
    return out


def word_hits(
    rows: DataFrame,
    key_cols: Sequence[str],
    words: DataFrame,
    text_cols: Sequence[str],
    literal: bool = False,
    many_words: bool = False,
) -> DataFrame:
    """``(key..., word, n_rows)`` for every word found in any text column of a row.

    ``n_rows`` counts the rows with that key that hold the word.  Texts are
    matched in the partitions they arrive in: no text is shuffled, and a key
    repeated very often is counted before its hits are.

    With ``many_words`` all words are found in one automaton pass per text, so
    the cost grows with the text rather than with text x words (see
    :func:`_automaton_matcher`); the empty word is in every non-NULL text and
    needs no matching.  Otherwise words are tested one by one.
    """
    texts = rows.select(*key_cols, *text_cols)
    table = keyword_table(words, literal)
    if many_words:
        present = F.lit(False)
        for c in text_cols:
            present = present | F.col(c).isNotNull()
        has_empty = table.where(F.col("word") == "").exists()
        empty_hits = texts.where(present & has_empty).select(*key_cols, F.lit("").alias("word"))
        hits = _automaton_hits(texts, key_cols, table.where(F.col("word") != ""), text_cols).unionByName(empty_hits)
    else:
        hits = _scan_hits(texts, key_cols, table, text_cols)
    return hits.groupBy(*key_cols, "word").agg(F.count(F.lit(1)).alias("n_rows"))


def meetings_both(hits: DataFrame, pairs: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Pair x row-key combinations where both words hit the row, with ``n_rows``.

    Each row's hit words are gathered into one set (bounded by the keyword
    table, with map-side partial aggregation); the set is exploded against
    the pair table on ``wordA`` and a pair is kept when its ``wordB`` is in
    the same set.  Only the small hit rows are shuffled.
    """
    word_sets = hits.groupBy(*key_cols).agg(F.collect_set("word").alias("_words"), F.max("n_rows").alias("n_rows"))
    candidates = word_sets.select(*key_cols, "n_rows", "_words", F.explode("_words").alias("wordA"))
    both = pairs.where(F.col("wordB").isNotNull())
    return candidates.join(both, "wordA").where(F.array_contains("_words", F.col("wordB"))).drop("_words")


def meetings_either(hits: DataFrame, pairs: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Pair x row-key combinations where at least one word hits the row, with ``n_rows``."""
    words = F.explode(F.array_distinct(F.array("wordA", "wordB"))).alias("word")
    of_word = pairs.select(*pairs.columns, words).where("word IS NOT NULL")
    return hits.join(of_word, "word").groupBy(*pairs.columns, *key_cols).agg(F.max("n_rows").alias("n_rows"))


def count_meetings(meetings: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum ``n_lines * n_rows * weight`` per group: the number of meeting (line, row) pairs."""
    rows = F.col("n_lines") * F.col("n_rows") * F.col("weight")
    return meetings.groupBy(*group_cols).agg(F.sum(rows).cast("bigint").alias("count"))
