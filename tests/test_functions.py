"""Column expressions on small rows built here, odd values included."""

import pytest

from patentlens.functions.codes import ipc_number
from patentlens.functions.dates import grant_date, grant_year
from patentlens.functions.text import all_terms_in_fields, joined_text, space_tokens, word_in_text
from patentlens.sources.keywords import parse_keyword_lines


@pytest.mark.parametrize(
    "text,year",
    [
        ("2003-02-28", 2003), (" 2003-2-3 ", 2003), ("2003-1-1", 2003), ("2003-02-30", None),
        ("0000-00-00", None), ("03/04/2003", None), ("20030304", None), ("unknown", None), ("", None),
        (None, None), ("2003-02-03x", None), ("2003-1-1\t", None), ("2003-002-01", None), ("2003-01-01\n", None),
        ("\u200b2003-01-01", None), ("99999-01-01", None),
    ],
)
def test_grant_year(spark, text, year):
    row = spark.createDataFrame([(text,)], "d string").select(grant_year("d").alias("y")).first()
    assert row.y == year


def test_grant_date_type(spark):
    row = spark.createDataFrame([("2004-7-3",)], "d string").select(grant_date("d").alias("d")).first()
    assert str(row.d) == "2004-07-03"


@pytest.mark.parametrize(
    "text,tokens",
    [
        ("a b", ["a", "b"]), ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a   ", ["a"]), ("   ", None),
        ("", None), (None, None), ("a\tb\nc", ["a\tb\nc"]), ("x \t ", ["x", "\t"]), ("\uff21\u3000b", ["\uff21\u3000b"]),
    ],
)
def test_space_tokens(spark, text, tokens):
    row = spark.createDataFrame([(text,)], "t string").select(space_tokens("t").alias("k")).first()
    assert row.k == tokens


def test_joined_text_skips_null(spark):
    rows = spark.createDataFrame([("a", "b"), (None, "b"), ("a", None), (None, None)], "x string, y string")
    assert [r.t for r in rows.select(joined_text("x", "y").alias("t")).collect()] == ["a b", "b", "a", ""]


@pytest.mark.parametrize(
    "text,word,like,literal",
    [
        ("cached", "cache", True, True), ("Cache", "cache", False, False), ("bus", "b_s", True, False),
        ("b_s", "b_s", True, True), ("abXYcd", "ab%cd", True, False), ("ab%cd", "ab%cd", True, True),
        ("anything", "", True, True), (None, "", False, False), ("text", None, False, False),
        ("a\\b", "a\\b", True, True), ("a\nb", "a_b", True, False),
    ],
)
def test_word_in_text(spark, text, word, like, literal):
    df = spark.createDataFrame([(text, word)], "t string, w string")
    row = df.select(word_in_text("t", "w").alias("like"), word_in_text("t", "w", literal=True).alias("lit")).first()
    assert (row.like, row.lit) == (like, literal)


def test_all_terms_in_fields(spark):
    df = spark.createDataFrame(
        [("cache", "coherency"), ("cache coherency", None), ("cache", None), (None, None)], "a string, d string"
    )
    got = [r.k for r in df.select(all_terms_in_fields(["cache", "coherency"], ["a", "d"]).alias("k")).collect()]
    assert got == [True, True, False, False]


def test_ipc_number_null_part(spark):
    df = spark.createDataFrame([("G", "06", "F", "12"), ("G", "06", "F", None)],
                               "section string, ipc_class string, subclass string, main_group string")
    assert [r.c for r in df.select(ipc_number().alias("c")).collect()] == ["G06F12", None]


def test_parse_keyword_lines(spark):
    # Raw lines as they appear in keyword files, odd ones included.
    values = ["\ufeffa,b", "c,d\r", "", "e", "f,", "g\uff0ch", "i,j,k", " l , m ", "n,o\r\r", "\ufeff\ufeffp,q"]
    lines = spark.createDataFrame([("L", i, v) for i, v in enumerate(values, 1)], "list_name string, line_no int, value string")
    got = [(r.wordA, r.wordB) for r in parse_keyword_lines(lines).orderBy("line_no").collect()]
    assert got == [
        ("a", "b"), ("c", "d"), ("", None), ("e", None), ("f", ""), ("g\uff0ch", None), ("i", "j"),
        (" l ", " m "), ("n", "o\r"), ("\ufeffp", "q"),
    ]


def test_only_ascii_space_separates_and_trims(spark):
    df = spark.createDataFrame([("a\u00a0 b\u00a0 ",)], "t string")
    assert df.select(space_tokens("t").alias("k")).first().k == ["a\u00a0", "b\u00a0"]
