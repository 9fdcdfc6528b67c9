"""Similar patents, new terms, class suggestions and topics, on small made-up texts."""

import math
import random
import re

import pytest

from patentlens.plans import themes as th


def details(spark, rows):
    return spark.createDataFrame(rows, "patent_id string, description_text string")


def test_similarity_to_a_watch_list(spark):
    detail = details(spark, [("L1", "valve pump the"), ("L1", "valve pump the"), ("A", "valve  valve "), ("B", "lens pump"), ("C", "lens"), ("D", "the of"), ("E", None)])
    listed = spark.createDataFrame([("L1",), ("L1",), ("gone",)], "patent_id string")
    got = {r.patent_id: r.similarity for r in th.similar_to_listed(detail, listed).collect()}
    # Four patents have words; valve, pump and lens are each in two of them.
    assert got == {"A": pytest.approx(1 / math.sqrt(2)), "B": pytest.approx(1 / 2), "C": 0.0}
    assert {r.similarity for r in th.similar_to_listed(detail, listed.limit(0)).collect()} == {0.0}


def test_emerging_terms(spark):
    detail = details(spark, [("old", "valve lens"), ("new", "valve quantum valve"), ("both", "lens"), ("undated", "rare"), ("new", None)])
    patent = spark.createDataFrame(
        [("old", "2001-02-03"), ("new", " 2020-1-2 "), ("both", "2014-12-31"), ("both", "2015-01-01"), ("undated", "2020-02-30"), ("silent", "2020-01-01")],
        "patent_id string, patent_date string",
    )
    got = [tuple(r) for r in th.emerging_terms(detail, patent).collect()]
    assert got == [("quantum", 0, 1, None), ("valve", 1, 1, 1.0), ("lens", 2, 1, 0.5)]


def test_more_text_is_dealt_to_more_tasks(spark, monkeypatch):
    detail = details(spark, [(f"P{i}", f"valve word{i}") for i in range(50)] + [("P1", "valve lens")])
    patent = spark.createDataFrame([(f"P{i}", f"20{10 + i % 10}-01-01") for i in range(50)], "patent_id string, patent_date string")
    expected = th.emerging_terms(detail, patent).collect()
    monkeypatch.setattr(th, "TASK_CHARACTERS", 10)
    terms = th.emerging_terms(detail, patent)
    characters = detail.toPandas()["description_text"].str.len().sum()
    plan = terms._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\(patent_id#\d+, (\d+)\), REPARTITION_BY_NUM", plan)
    assert dealt and set(map(int, dealt)) == {-(-characters // 10)}
    assert terms.collect() == expected and {r.value: r.old_patents for r in expected}["valve"] == 25


def test_class_with_the_largest_share_of_pairs(spark):
    lines = spark.createDataFrame(
        [("R2", 1, "﻿valve,pump\r"), ("R2", 2, "valve,pump"), ("R2", 3, "lens,mirror"), ("R1", 1, "lens,mirror"), ("R1", 2, "no comma"), ("R1", 3, "gear,shaft"), ("R3", 1, "v_lve,%ump")],
        "list_name string, line_no int, value string",
    )
    detail = details(spark, [("A", "a valve and a pump"), ("B", "lens"), ("B", "mirror"), ("C", "lenses, mirrors"), ("D", None)])
    got = {r.patent_id: tuple(r)[1:] for r in th.suggested_classes(detail, lines).collect()}
    assert got == {"A": ("R3", 1, 1.0), "C": ("R1", 1, 0.5)}


def test_held_pairs_are_told_apart_by_numbers(spark):
    lines = [("R1", 1, "valve,pump"), ("R1", 2, "valve,pump"), ("R1", 3, "valve,lens"), ("R1", 4, "pump,valve"), ("R2", 1, ","), ("R2", 2, "gear,")]
    detail = details(spark, [("A", "valve, pump")] * 3 + [("A", "pump valve"), ("A", None), ("B", "lens valve"), ("B", "pump"), ("C", ""), ("D", None)])
    found = th.suggested_classes(detail, spark.createDataFrame(lines, "list_name string, line_no int, value string"))
    assert {tuple(r) for r in found.collect()} == {("A", "R1", 2, 2 / 3), ("B", "R2", 1, 0.5), ("C", "R2", 1, 0.5)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"keys=\[patent_id#\d+, list_name#\d+, pair#\d+\]", plan), plan
