"""Searches answered from a stored index against tests of every text."""

import random
import re
from collections import Counter

import pytest

from patentlens import jobs
from patentlens.plans import search_index as si
from patentlens.sources.csv import write_csv

SEARCHES = [("cache", "bus"), ("µm", "x"), ("a_e", "%us"), ("", "ca%bus"), ("_", "𝒳"), ("zzz", "bus"), ("bus", "cache"), (".*", "\\")]


@pytest.fixture(scope="module")
def rows():
    r = random.Random(6)
    pieces = ["cache", "cach", "bus", "µm", "x", " ", "\n", "ace", "𝒳y", ".*", "\\", "é"]
    made = [(f"P{i % 150}", "".join(r.choices(pieces, k=r.randrange(8)))) for i in range(300)]
    return made + made[:30] + [("P1", None), ("P2", "")]


def by_hand(rows, a, b):
    patterns = [re.compile("".join({"_": ".", "%": ".*"}.get(c, re.escape(c)) for c in word), re.S) for word in (a, b)]
    counts = Counter(p for p, text in rows if text is not None and all(x.search(text) for x in patterns))
    return [(a, b, p, 2.0 * n) for p, n in sorted(counts.items(), key=lambda c: (-c[1], c[0]))]


def test_index_gives_what_a_full_search_gives(spark, rows, scratch):
    export = write_csv(spark.createDataFrame(rows, "patent_id string, description_text string"), f"{scratch}/detail")
    got = jobs.text_search_index_job(spark, export, f"{scratch}/index", SEARCHES).collect()
    assert [tuple(r) for r in got] == [row for pair in SEARCHES for row in by_hand(rows, *pair)]
    again = jobs.indexed_search(spark, f"{scratch}/index", SEARCHES[:1]).collect()
    assert [tuple(r) for r in again] == by_hand(rows, *SEARCHES[0])


def test_only_parts_with_candidates_are_read(spark, scratch):
    rows = [(f"P{i}", f"common words {'needle' if i == 77 else i}") for i in range(400)]
    si.build_text_index(spark.createDataFrame(rows, "patent_id string, description_text string"), f"{scratch}/index", texts_per_part=20)
    found = si.candidate_texts(spark, f"{scratch}/index", ["needle", "common"])
    assert [r.patent_id for r in found.collect()] == ["P77"]
    texts = spark.read.parquet(f"{scratch}/index/texts")
    assert texts.select("part").distinct().count() > 10
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*part#\d+ = \d+", plan), plan


def test_texts_and_places_are_read_once(spark, scratch):
    # Made-up descriptions, some repeated, of one patent more often than of others.
    rows = [("P0" if i % 5 == 0 else f"P{i}", f"cache lines and buses {i // 2}") for i in range(200)] + [("P1", None)]
    read = spark.sparkContext.accumulator(0)
    counted = spark.sparkContext.parallelize(rows, 4).map(lambda row: (read.add(1), row)[1])
    si.build_text_index(spark.createDataFrame(counted, "patent_id string, description_text string"), f"{scratch}/index", texts_per_part=20)
    assert read.value == len(rows)

    texts = spark.read.parquet(f"{scratch}/index/texts")
    assert texts.select("text_no").distinct().count() == texts.count() == len({r for r in rows if r[1] is not None})
    found = si.candidate_texts(spark, f"{scratch}/index", ["microcomputers and microprocessors", "buses"])
    assert found.count() == 0
    found = si.candidate_texts(spark, f"{scratch}/index", ["cache lines", "us"])
    assert found.count() == texts.count()
    assert "/index/places" not in found._jdf.queryExecution().executedPlan().toString()
