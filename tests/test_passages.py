"""The closest meeting of two search words, against all stretches of random texts."""

import random

import pytest

from patentlens import jobs
from patentlens.plans.passages import closest_passages, shortest_passage
from patentlens.sources.csv import write_csv


def test_equals_the_shortest_of_all_stretches():
    r = random.Random(5)
    for _ in range(3000):
        text = "".join(r.choices("abé", k=r.randrange(2, 14)))
        a, b = ("".join(r.choices("abé", k=r.randrange(1, 4))) for _ in range(2))
        holding = [text[i:j] for i in range(len(text)) for j in range(i + 1, len(text) + 1) if a in text[i:j] and b in text[i:j]]
        if holding:
            assert shortest_passage(text, a, b) == min(holding, key=lambda s: (len(s), s)), (text, a, b)


def test_one_passage_per_patent(spark, scratch):
    rows = [
        ("A", "cache and coherency, then coherency\n\"cache\""),
        ("A", "cache  coherency"),
        ("B", "caches of µ coherency"),
        ("C", "cache"),
        ("C", "coherency"),
        ("D", None),
        ("E", "Cache coherency"),
    ]
    detail = spark.createDataFrame(rows + rows[:3], "patent_id string, description_text string")
    got = jobs.passage_search_job(spark, write_csv(detail, f"{scratch}/detail"), f"{scratch}/out").collect()
    # Both texts of A have a passage of 16 characters.
    assert [tuple(r) for r in got] == [("A", "cache  coherency", 16), ("B", "caches of µ coherency", 21)]
    assert closest_passages(detail, "heat", "heater").count() == 0
    with pytest.raises(ValueError):
        closest_passages(detail, "cache", "")
