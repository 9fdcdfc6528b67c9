"""Keyword matching: both matching paths agree with each other and with LIKE."""

import re
import tempfile
from collections import Counter

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patentlens.functions.text import like_pattern
from patentlens.operators.keyword_match import _automaton_matcher, keyword_table, like_regex, word_hits
from patentlens.plans.text import pair_counts_all, pair_counts_all_lists, pair_counts_any

ALPHABET = st.sampled_from(list("ab_%\\ \né"))


@settings(max_examples=60, deadline=None)
@given(words=st.lists(st.text(ALPHABET, min_size=0, max_size=4), min_size=1, max_size=6),
       texts=st.lists(st.text(ALPHABET, min_size=0, max_size=12), min_size=1, max_size=6))
def test_like_regex_agrees_with_spark_like(spark, words, texts):
    pairs = [(t, w) for t in texts for w in words]
    df = spark.createDataFrame(pairs, "t string, w string")
    got = [r.m for r in df.select(F.like("t", like_pattern("w")).alias("m")).collect()]
    want = [re.search(like_regex(w), t, re.DOTALL) is not None for t, w in pairs]
    assert got == want


# Texts and keywords made up for the test, with the awkward cases on purpose.
TEXTS = [
    ("P1", "the cache coherency of the bus", None),
    ("P2", "Cache stores\nlines; bus_width 64%", "a\\b path"),
    ("P3", None, None),
    ("P4", "", "dense storage engine"),
    ("P1", "the cache coherency of the bus", None),
]
WORDS = ["cache", "Cache", "bus_", "b_s", "stor%ge", "%", "_", "", " of ", "a\\b", "64%", "s\nl", "zzz", "e",
         "coherency of", "lines;"]


@pytest.mark.parametrize("literal", [False, True])
def test_automaton_and_scan_paths_agree(spark, literal):
    rows = spark.createDataFrame(TEXTS, "patent_id string, abstract string, description string")
    words = spark.createDataFrame([(w,) for w in WORDS], "word string")
    cols = ["abstract", "description"]
    by_automaton = {tuple(r) for r in word_hits(rows, ["patent_id"], words, cols, literal, many_words=True).collect()}
    by_scan = {tuple(r) for r in word_hits(rows, ["patent_id"], words, cols, literal).collect()}
    assert by_automaton == by_scan
    expected = Counter()
    for pid, *fields in TEXTS:
        texts = [f for f in fields if f is not None]
        for w in WORDS:
            if any(w in f if literal else re.search(like_regex(w), f, re.DOTALL) for f in texts):
                expected[pid, w] += 1
    assert by_scan == {(pid, w, n) for (pid, w), n in expected.items()}


def test_automaton_hands_hits_on_in_small_parts():
    words = [f"w{i}." for i in range(50)]
    texts = pd.DataFrame({"patent_id": range(1000), "text": " ".join(words)})
    parts = list(_automaton_matcher([(w, False, "", "") for w in words], ["patent_id"], ["text"], 100)(iter([texts])))
    assert [len(p) for p in parts] == [100 * 50] * 10
    found = pd.concat(parts)
    assert len(found.drop_duplicates()) == 1000 * 50 and set(found["patent_id"]) == set(range(1000))


@pytest.mark.parametrize("size", [2, 400])
def test_a_report_matches_short_and_long_lists_alike(spark, size):
    gov = spark.createDataFrame([("P1", "R1", "w1 and w2", None)], "patent_id string, rpc_num string, abstract string, description string")
    org = spark.createDataFrame([("P1",)], "patent_id string")
    lines = spark.createDataFrame([("L", i, f"w{i},w{i + 1}") for i in range(size)], "list_name string, line_no int, value string")
    one, all_lists = pair_counts_all(gov, org, lines, "L"), pair_counts_all_lists(gov, org, lines)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (one, all_lists)]
    assert ["MapInPandas" in p for p in plans] == [False, True]
    assert [(r.wordA, r.wordB, r["count"]) for r in one.where("wordA = 'w1'").collect()] == [("w1", "w2", 1)]


def test_pair_counts_read_the_text_once(spark):
    detail = spark.createDataFrame([("P1", "a b")], "patent_id string, description_text string")
    lines = spark.createDataFrame([("L", 1, "a,b")], "list_name string, line_no int, value string")
    path = tempfile.mkdtemp(prefix="patentlens-test-") + "/detail"
    detail.write.parquet(path)
    plan = pair_counts_any(spark.read.parquet(path), lines, "L")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("description_text#") and plan.count("Relation [patent_id") == 1


def test_keyword_table_anchor(spark):
    words = spark.createDataFrame([("ab%cde",), ("x_y",), ("plain",), ("%",)], "word string")
    got = {r.word: (r.wild, r.anchor) for r in keyword_table(words).collect()}
    assert got == {"ab%cde": (True, "cde"), "x_y": (True, "x"), "plain": (False, ""), "%": (True, "")}
