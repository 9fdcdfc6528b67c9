"""Text expressions: combined fields, space tokens and keyword tests.

Tokenisation follows the plain ``split(" ")`` convention of the original
word-count jobs: only the ASCII space separates tokens; case, punctuation,
tabs and line breaks stay inside tokens; two adjacent spaces yield an empty
token and a leading space a leading empty token; trailing spaces are dropped
first, and an empty text yields no token at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The thirteen lower-case stop words of the word-count reports, compared exactly.
STOP_WORDS = ("a", "an", "the", "in", "on", "at", "to", "of", "for", "and", "is", "as", "be")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def joined_text(*cols: Column | str) -> Column:
    """Fields joined by one space, NULL fields left out (all NULL gives '')."""
    return F.concat_ws(" ", *[_col(c) for c in cols])


def space_tokens(text: Column | str) -> Column:
    """Array of space-separated tokens, or NULL when there are none.

    ``rtrim`` removes trailing U+0020 only (tabs and line breaks stay), and
    ``split`` with limit -1 keeps every inner and leading empty token.
    """
    trimmed = F.rtrim(_col(text))
    return F.when(trimmed != "", F.split(trimmed, " ", -1))


def like_pattern(word: Column | str) -> Column:
    """LIKE pattern ``%word%``; '_' and '%' in the word stay wildcards.

    A backslash in the word is escaped so that it is matched literally
    instead of acting as LIKE's escape character.
    """
    w = F.regexp_replace(_col(word), r"\\", r"\\\\")
    return F.concat(F.lit("%"), w, F.lit("%"))


def word_in_text(text: Column | str, word: Column | str, literal: bool = False) -> Column:
    """TRUE when a non-NULL text holds the word, case-sensitively; never NULL.

    With ``literal=False`` '_' in the word stands for any one character and
    '%' for any run.  Words without wildcard characters are tested with a
    plain substring search, which avoids compiling a pattern per row.
    """
    t, w = _col(text), _col(word)
    plain = t.contains(w)
    if literal:
        test = plain
    else:
        wild = w.contains("_") | w.contains("%")
        test = F.when(wild, F.like(t, like_pattern(w))).otherwise(plain)
    return F.coalesce(test, F.lit(False))


def word_in_any(fields: Sequence[Column | str], word: Column | str, literal: bool = False) -> Column:
    """TRUE when at least one of the fields holds the word."""
    tests = [word_in_text(f, word, literal) for f in fields]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def all_terms_in_fields(terms: Iterable[str], fields: Sequence[Column | str]) -> Column:
    """Every literal term occurs in at least one field (NULL fields hold none)."""
    out = F.lit(True)
    for term in terms:
        out = out & word_in_any(fields, F.lit(term), literal=True)
    return out
