"""Reports on a few rows whose results are worked out by hand.

The rows, made up for the tests, hold repeats, NULLs and ties on purpose.
"""

import pytest

from patentlens.plans import classification as cls
from patentlens.plans import gov_interest as gi
from patentlens.plans import portfolio as pf
from patentlens.plans import text as tx

ORG = "disambig_assignee_organization"


@pytest.fixture(scope="module")
def t(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    return {
        # P1 arrives twice, P3 again with another title; P4 has no readable date.
        "patent": table(
            [("P1", "2001-02-06", "a"), ("P1", "2001-02-06", "a"), ("P2", " 2002-1-8 ", "b"), ("P3", "2002-03-05", "c"),
             ("P3", "2002-03-05", "C"), ("P4", "unknown", "d")],
            "patent_id string, patent_date string, patent_title string"),
        "assignee": table(
            [("P1", "Acme"), ("P1", "Borel"), ("P2", "Acme"), ("P2", "Acme"), ("P3", "Borel"), ("P3", None), ("P4", "Acme")],
            f"patent_id string, {ORG} string"),
        "cpc": table(
            [("P1", "G1"), ("P1", "G1"), ("P1", "G2"), ("P2", "G1"), ("P3", "G2"), ("P3", None), ("P4", "G1")],
            "patent_id string, cpc_group string"),
        "ipc": table(
            [("P1", "G", "06", "F", "12"), ("P2", "G", "06", "F", "12"), ("P2", "H", "01", "L", "3"), ("P3", "H", None, "L", "3"),
             ("P3", "A", "01", "B", "1")],
            "patent_id string, section string, ipc_class string, subclass string, main_group string"),
        "gov": table(
            [("P1", "R1", "cache bus", None), ("P1", "R1", "cache bus", None), ("P2", "R2", None, "bus only"), ("P3", None, "bus", "cache")],
            "patent_id string, rpc_num string, abstract string, description string"),
        "org": table([("P1", "Army"), ("P1", "Navy"), ("P2", "Army"), ("P3", "Navy")], "patent_id string, fedagency_name string"),
        "detail": table(
            [("P1", "bus bus cache"), ("P1", "bus"), ("P2", " bus"), ("P3", None)], "patent_id string, description_text string"),
        "lines": table([("L", 1, "cache,bus"), ("L", 2, "cache,bus"), ("L", 3, "bus,zzz"), ("L", 4, "bus")],
                       "list_name string, line_no int, value string"),
    }


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_competitor_cpc_counts(t):
    got = pf.competitor_cpc_counts(t["assignee"], t["cpc"], t["patent"], ["Acme", "Borel", "Nobody"])
    found = {(r.assignee, r.cpc_group): r["count"] for r in got.collect() if r["count"]}
    # Repeated patent rows multiply: P1 of Acme in G1 is one owner row, two CPC rows and two patent rows.
    assert found == {("Acme", "G1"): 7, ("Acme", "G2"): 2, ("Borel", "G1"): 4, ("Borel", "G2"): 4, ("Borel", None): 2}


def test_assignee_cpc_year_counts(t):
    got = pf.assignee_cpc_year_counts(t["assignee"], t["cpc"], t["patent"], "Acme")
    found = {(r.cpc_group, r.year): r["count"] for r in got.collect()}
    # Two equal patent rows, one owner row and two equal CPC rows of P1 make four.
    assert found == {("G1", 2001): 4, ("G2", 2001): 2, ("G1", 2002): 2, ("G1", None): 1}


def test_top_assignees_per_cpc_group_cuts_ties_by_name(t):
    got = pf.top_assignees_per_cpc_group(t["assignee"], t["cpc"], 1)
    assert {r.cpc_group: [tuple(x) for x in r.top_assignees] for r in got.collect()} == {"G1": [("Acme", 5)], "G2": [("Borel", 2)]}


def test_year_top_ipc(t):
    got = cls.year_top_ipc(t["patent"], t["ipc"], 2001, 2002, 2)
    # P3 stands for two different rows in 2002; its incomplete code counts as NULL.
    assert {r.year: [tuple(x) for x in r.ipc_counts] for r in got.collect()} == {
        2001: [("G06F12", 1)], 2002: [(None, 2), ("A01B1", 2)]}


def test_assignee_gov_interest_counts(t):
    got = gi.assignee_gov_interest_counts(t["assignee"], t["gov"])
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {"Acme": (2,), "Borel": (2,)}


def test_term_cooccurrence_by_year(t):
    got = gi.term_cooccurrence_by_year(t["gov"], t["org"], t["patent"], ["cache", "bus"])
    # P1: two texts, two agencies, one distinct patent row; P3: one, one and two.
    assert {r.year: r["count"] for r in got.collect()} == {2001: 4, 2002: 2}


def test_detail_word_patent_frequency(t):
    assert rows(tx.detail_word_patent_frequency(t["detail"])) == [("", 1), ("bus", 2), ("cache", 1)]


def test_pair_counts_by_year(t):
    got = tx.pair_counts_by_year(t["gov"], t["org"], t["patent"], t["lines"], "L")
    # The pair is listed twice, so it counts twice as often as the terms do.
    assert rows(got) == [(2001, "cache", "bus", 8), (2002, "cache", "bus", 4)]


def test_cpc_group_first_year(t):
    assert rows(cls.cpc_group_first_year(t["patent"], t["cpc"])) == [
        ("G1", 2001, 2001, 2), ("G1", 2001, 2002, 1), ("G2", 2001, 2001, 1), ("G2", 2001, 2002, 2), (None, 2002, 2002, 2)]


def test_competitor_field_share_by_year(t):
    got = [tuple(r) for r in pf.competitor_field_share_by_year(t["assignee"], t["cpc"], t["patent"], ["Borel", "Acme"], "G1").collect()]
    assert got == [("Borel", None, 0, 1, 0.0), ("Borel", 2001, 4, 8, 0.5), ("Borel", 2002, 0, 2, 0.0),
                   ("Acme", None, 1, 1, 1.0), ("Acme", 2001, 4, 8, 0.5), ("Acme", 2002, 2, 2, 1.0)]


def test_keyword_pair_lift(t):
    # Six joined rows: all hold "bus", five hold "cache" as well.
    got = [tuple(r) for r in tx.keyword_pair_lift(t["gov"], t["org"], t["lines"], "L").collect()]
    assert got == [("cache", "bus", 5, 6, 5, 5.0, 1.0)]


def test_class_reports_shuffle_each_table_once(spark, t):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counts = pf.top_assignees_per_cpc_group(t["assignee"], t["cpc"])
        plan = counts._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    below = plan[plan.index("SortMergeJoin"):]
    assert below.count("Exchange") == 2
