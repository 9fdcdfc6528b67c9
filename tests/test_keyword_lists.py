"""Keyword lists drafted from texts, on small made-up records."""

from itertools import combinations

from patentlens import jobs
from patentlens.plans.keyword_lists import typical_pairs
from patentlens.sources.csv import write_csv
from patentlens.sources.keywords import parse_keyword_lines, read_keyword_files

SCHEMA = "patent_id string, rpc_num string, title string, abstract string, description string"
GOV = [
    ("P1", "R1", "t", "valve pump", "the valve\nseal"),
    ("P2", "R1 R2", "t", "pump valve  lens", None),
    ("P2", "R1 R2", "t", "pump valve  lens", None),
    ("P3", " R2", "t", None, "lens mirror 5% a_b x,y back\\slash"),
    ("P4", None, "t", "pump", ""),
    ("P5", "r2", "t", "", None),
]


def test_typical_words_are_paired_where_they_meet(spark):
    got = [tuple(r) for r in typical_pairs(spark.createDataFrame(GOV, SCHEMA), keywords=2).collect()]
    # R1: valve leads by 2/2 - 0/3, pump by 2/2 - 1/3.  R2: lens by 2/2 - 0/3, mirror by 1/2 - 0/3.
    assert got == [("R1", "pump", "valve", 2), ("R2", "lens", "mirror", 1)]


def test_only_one_class(spark):
    gov = spark.createDataFrame([("P1", "R1", "t", "b c", "d"), ("P2", "R1", "t", "d", "c")], SCHEMA)
    assert [tuple(r)[1:] for r in typical_pairs(gov, keywords=2).collect()] == [("c", "d", 2)]
    assert typical_pairs(gov.limit(0)).count() == 0


def test_stored_lists_read_back_as_the_same_pairs(spark, scratch):
    csv = write_csv(spark.createDataFrame(GOV, SCHEMA), f"{scratch}/gov")
    pairs = {tuple(r)[:3] for r in jobs.keyword_list_mining_job(spark, csv, f"{scratch}/out").collect()}
    lines = parse_keyword_lines(read_keyword_files(spark, f"{scratch}/out/lists"))
    assert {(r.list_name, r.wordA, r.wordB) for r in lines.collect()} == pairs
    assert {p[1:] for p in pairs if p[0] == "R1"} == set(combinations(["lens", "pump", "valve"], 2))
