"""Analyses on the hand-made fixture, against results worked out by hand."""

import pytest

from patentlens.plans import classification as cls
from patentlens.plans import gov_interest as gi
from patentlens.plans import portfolio as pf
from patentlens.plans import text as tx
from tests.fixture_data import tables


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


def as_dict(df, key="cpc_group", value="count"):
    return {r[key]: r[value] for r in df.collect()}


def test_company_cpc_counts_count_joined_rows(t):
    # P2 has two matching owner rows and counts twice; the upper-case name misses.
    got = as_dict(pf.assignee_cpc_counts(t["assignee"], t["cpc"], "Acme Limited"))
    assert got == {"G1": 5, "G2": 2, "G3": 1, "G4": 1, "G5": 1, "G6": 1}


def test_all_owner_cpc_counts_include_null_owner(t):
    got = as_dict(pf.assignee_cpc_counts(t["assignee"], t["cpc"], None))
    assert got == {"G1": 6, "G2": 4, "G3": 1, "G4": 1, "G5": 1, "G6": 1}


def test_cpc_counts_order_is_count_then_group(t):
    rows = pf.assignee_cpc_counts(t["assignee"], t["cpc"], "Acme Limited").collect()
    assert [r.cpc_group for r in rows] == ["G1", "G2", "G3", "G4", "G5", "G6"]


def test_patents_before_cutoff(t):
    rows = pf.assignee_patents_before(t["assignee"], t["patent"], "Acme Limited", 2005).collect()
    # 2005 is excluded, the unreadable date dropped, repeats kept, newest first.
    assert [r.patent_id for r in rows] == ["P2", "P2", "P1", "P1"]
    assert rows[0].__fields__[0] == "patent_id"


def test_patents_by_year_nested(t):
    rows = pf.assignee_patents_by_year(t["assignee"], t["patent"], "Acme Limited", 2005).collect()
    assert [(r.year, r["count"]) for r in rows] == [(2004, 2), (2002, 2)]
    assert [g.disambig_assignee_organization for g in rows[0].grouped_data] == ["Acme Limited", "Acme Limited UK"]


def test_ipc_top_cpc_for_company(t):
    patents = cls.company_patents(t["assignee"], "Acme Limited")
    got = {r.IPC_number: [(c.cpc_group, c["count"]) for c in r.cpc_counts]
           for r in cls.ipc_top_cpc(t["cpc"], t["ipc"], 5, patents).collect()}
    assert got == {
        None: [("G1", 1)],
        "G06F9": [("G1", 2), ("G2", 1)],
        "H04L1": [("G1", 1), ("G2", 1), ("G3", 1), ("G4", 1), ("G5", 1)],
    }


def test_year_top_cpc_inclusive_range(t):
    got = {r.year: [(c.cpc_group, c["count"]) for c in r.cpc_counts]
           for r in cls.year_top_cpc(t["patent"], t["cpc"], 2002, 2005, 5).collect()}
    assert got == {
        2002: [("G1", 1), ("G2", 1)],
        2004: [("G1", 1)],
        2005: [("G1", 1), ("G2", 1), ("G3", 1), ("G4", 1), ("G5", 1)],
    }


def test_competitor_counts_exact_with_zero(t):
    rows = pf.competitor_counts(t["assignee"], t["cpc"], t["patent"], ["Acme Limited", "Borel"], "G1").collect()
    assert [(r.assignee, r["count"]) for r in rows] == [("Acme Limited", 5), ("Borel", 0)]


def test_competitor_counts_contains(t):
    rows = pf.competitor_counts(t["assignee"], t["cpc"], t["patent"], ["Acme Limited", "Borel"], "G1", "contains")
    assert {r.assignee: r["count"] for r in rows.collect()} == {"Acme Limited": 6, "Borel": 1}


def test_competitor_counts_by_year_null_year_group(t):
    rows = pf.competitor_counts_by_year(t["assignee"], t["cpc"], t["patent"], ["Acme Limited", "Borel"], "G1").collect()
    assert [(r.assignee, r.year, r["count"]) for r in rows] == [
        ("Acme Limited", None, 1), ("Acme Limited", 2002, 2), ("Acme Limited", 2004, 1), ("Acme Limited", 2005, 1)
    ]


def test_competitor_report_layout(t):
    names = ["Acme Limited", "Borel"]
    a, c, p = t["assignee"], t["cpc"], t["patent"]
    report = pf.competitor_report(
        pf.competitor_counts(a, c, p, names, "G1"), pf.competitor_counts_by_year(a, c, p, names, "G1"),
        names, ["ACME", "BOREL"],
    )
    lines = [(r.line_no, r.line) for r in report.collect()]
    expected = [
        "The number of patents of ACME in this specified field is 5.",
        "The number of patents of BOREL in this specified field is 0.",
        "", "ACME Patents by Year:", "unknown: 1", "2002: 2", "2004: 1", "2005: 1",
        "", "BOREL Patents by Year:", "",
    ]
    assert lines == list(enumerate(expected, start=1))


def test_class_counts_drop_patents_without_agency(t):
    got = as_dict(gi.class_counts(t["gov"], t["org"]), "rpc_num")
    assert got == {"R01A02": 2, "R01A02 R01A01": 1, "R01A01": 1}


def test_class_flag_and_subset(t):
    flags = [r["expiration time"] for r in gi.class_flag(t["gov"], t["org"], "R01A02").collect()]
    assert sorted(flags) == [1, 1, 2, 2]
    assert gi.class_subset(t["gov"], t["org"], "R01A02").count() == 3
    assert gi.class_flag(t["gov"], t["org"], "R01A02", only_flagged=True).count() == 2


def pairs_of(df):
    return {(r.wordA, r.wordB): r["count"] for r in df.collect()}


def test_both_word_pair_counts(t):
    got = pairs_of(tx.pair_counts_all(t["gov"], t["org"], t["lines"], "L"))
    # Words may sit in different fields; '_' in b_s is a wildcard.
    assert got == {("cache", "coherency"): 3, ("b_s", "cache"): 3}


def test_both_word_pair_counts_in_class(t):
    got = pairs_of(tx.pair_counts_all(t["gov"], t["org"], t["lines"], "L", code="R01A02"))
    assert got == {("b_s", "cache"): 3, ("cache", "coherency"): 2}


def test_either_word_pair_counts(t):
    got = pairs_of(tx.pair_counts_any(t["detail"], t["lines"], "L"))
    # The repeated line doubles; the line without a comma keeps a NULL wordB.
    assert got == {("cache", "coherency"): 2, ("b_s", "cache"): 2, ("bus", "zzz"): 2, ("bus", None): 1}


def test_either_word_pair_counts_for_listed_ids(t):
    got = pairs_of(tx.pair_counts_any(t["detail"], t["lines"], "L", ids=t["ids"]))
    assert got == {("cache", "coherency"): 1, ("b_s", "cache"): 2, ("bus", "zzz"): 2, ("bus", None): 1}


def test_pair_patent_ids(t):
    ids = {r.patent_id for r in tx.pair_patent_ids(t["detail"], t["ids"], t["lines"], "L").collect()}
    matched = {r.patent_id for r in tx.pair_patent_ids(t["detail"], t["ids"], t["lines"], "L", matched_only=True).collect()}
    assert ids == {"P1", "P3"}
    assert matched == {"P1"}


def test_pair_patent_ids_empty_when_nothing_matches(spark, t):
    lines = spark.createDataFrame([("L", 1, "qqq,rrr")], "list_name string, line_no int, value string")
    assert tx.pair_patent_ids(t["detail"], t["ids"], lines, "L").count() == 0


def test_term_cooccurrence(t):
    # P3's NULL description does not hide the terms in its abstract.
    assert gi.term_cooccurrence_count(t["gov"], t["org"], ["cache", "coherency"]).first()["count"] == 3


def test_term_cooccurrence_zero(t):
    assert gi.term_cooccurrence_count(t["gov"], t["org"], ["nowhere"]).first()["count"] == 0


def test_weighted_search(t):
    first = {r.patent_id: r.weightedCount for r in tx.weighted_search(t["detail"], "A", 2.0, "B", 1.0).collect()}
    additive = {r.patent_id: r.weightedCount
                for r in tx.weighted_search(t["detail"], "A", 2.0, "B", 1.0, scoring="additive").collect()}
    assert first == {"P1": 4.0, "P2": 2.0}
    assert additive == {"P1": 6.0, "P2": 3.0}


def test_word_counts(t):
    got = as_dict(tx.gov_word_counts(t["gov"], t["org"]), "value")
    assert got == {"the": 4, "bus": 4, "cache": 3, "coherency": 3, "of": 2, "": 2, "The": 1, "cached": 1, "a": 1}


def test_word_counts_without_stop_words(t):
    got = as_dict(tx.gov_word_counts(t["gov"], t["org"], stop_words=tx.STOP_WORDS), "value")
    assert got == {"bus": 4, "cache": 3, "coherency": 3, "": 2, "The": 1, "cached": 1}


def test_class_word_counts(t):
    got = as_dict(tx.gov_word_counts(t["gov"], t["org"], code="R01A02"), "value")
    assert got["cache"] == 2 and got["coherency"] == 2 and got["the"] == 4


def test_cpc_group_cooccurrence_brute_force(t, spark):
    # Repeated rows and a NULL group are added on top of the fixture.
    extra = spark.createDataFrame([("P3", "G1"), ("P3", None), ("P1", "G2")], "patent_id string, cpc_group string")
    cpc = t["cpc"].unionByName(extra)
    sets = {}
    for r in cpc.collect():
        if r.cpc_group is not None:
            sets.setdefault(r.patent_id, set()).add(r.cpc_group)
    expected = {}
    for groups in sets.values():
        for a in groups:
            for b in groups:
                if a < b:
                    expected[(a, b)] = expected.get((a, b), 0) + 1
    got = {(r.group_a, r.group_b): r.patents for r in cls.cpc_group_cooccurrence(cpc).collect()}
    assert got == expected


def test_patent_profiles(t):
    rows = {r.patent_id: r for r in cls.patent_profiles(t["patent"], t["assignee"], t["cpc"], t["ipc"]).collect()}
    assert set(rows) == {"P1", "P2", "P3", "P4", "P5", "P6"}
    assert rows["P2"].assignees == ["Acme Limited", "Acme Limited UK"]
    assert rows["P6"].assignees == ["ACME LIMITED"]
    assert rows["P4"].ipc_numbers == []
    assert rows["P5"].ipc_numbers == [] and rows["P5"].cpc_groups == ["G1"]
    assert rows["P1"].patent_dates == ["2002-03-05"]


def test_assignee_year_counts_distinct_patents(t):
    got = {(r.disambig_assignee_organization, r.year): r.patents
           for r in pf.assignee_year_counts(t["assignee"], t["patent"]).collect()}
    assert got[("Acme Limited", 2002)] == 1
    assert got[("Acme Limited", None)] == 1
    assert ("ACME LIMITED", 2001) in got and all(k[0] is not None for k in got)


def test_name_variants(t):
    rows = [(r[0], r.rows, r.exact_substring) for r in pf.assignee_name_variants(t["assignee"], "Acme Limited").collect()]
    assert rows == [("ACME LIMITED", 1, False), ("Acme Limited UK", 1, True)]


def test_agency_and_year_class_counts(t):
    agency = {(r.fedagency_name, r.rpc_num): r["count"] for r in gi.agency_class_counts(t["gov"], t["org"]).collect()}
    assert agency == {("x", "R01A02"): 1, ("y", "R01A02"): 1, ("x", "R01A02 R01A01"): 1, ("x", "R01A01"): 1}
    by_year = {(r.rpc_num, r.year): r["count"] for r in gi.class_counts_by_year(t["gov"], t["org"], t["patent"]).collect()}
    # P1's repeated patent row is removed before the join.
    assert by_year == {("R01A02", 2002): 2, ("R01A02 R01A01", 2004): 1, ("R01A01", 2005): 1}


def test_weighted_search_by_assignee(t):
    rows = tx.weighted_search_by_assignee(t["detail"], t["assignee"], "A", 2.0, "B").collect()
    assert [(r[0], r.weightedCount, r.patents) for r in rows] == [("Acme Limited", 6.0, 2), ("Acme Limited UK", 2.0, 1)]


def test_top_words_skip_empty_and_stop_words(spark, t):
    lines = spark.createDataFrame([("R01A02", 1, "cache,bus")], "list_name string, line_no int, value string")
    rows = tx.top_words_per_class(t["gov"], t["org"], lines, 3).collect()
    assert [(r["class"], [(w.value, w["count"]) for w in r.top_words]) for r in rows] == [
        ("R01A02", [("bus", 4), ("cache", 2), ("coherency", 2)])
    ]


def test_results_do_not_depend_on_partitioning(spark, t):
    before = set(tx.pair_counts_any(t["detail"], t["lines"], "L").collect())
    spread = t["detail"].repartition(5)
    after = set(tx.pair_counts_any(spread, t["lines"], "L").collect())
    assert before == after


def test_report_totals_from_years_equal_counts(t):
    names = ["Acme Limited", "Borel", "Acme Limited"]
    a, c, p = t["assignee"], t["cpc"], t["patent"]
    by_year = pf.competitor_counts_by_year(a, c, p, names, "G1")
    assert pf.competitor_totals(by_year, names).collect() == pf.competitor_counts(a, c, p, names, "G1").collect()
    derived = pf.competitor_report(None, by_year, names).collect()
    given = pf.competitor_report(pf.competitor_counts(a, c, p, names, "G1"), by_year, names).collect()
    assert derived == given


def test_cpc_group_growth(t):
    got = {(r.cpc_group, r.year): (r["count"], r.previous, r.change)
           for r in cls.cpc_group_growth(t["patent"], t["cpc"]).collect()}
    # P1's repeated row is removed first; P4's unreadable date leaves it out.
    assert got[("G1", 2002)] == (1, 0, 1)
    assert got[("G1", 2005)] == (1, 1, 0)
    assert got[("G1", 2006)] == (1, 1, 0)
    assert got[("G2", 2002)] == (1, 1, 0)
    assert got[("G2", 2005)] == (1, 0, 1)
    assert len(got) == 11


def test_assignee_top_cpc_share(t):
    rows = {r[0]: r for r in cls.assignee_top_cpc_share(t["assignee"], t["cpc"], 2).collect()}
    acme = rows["Acme Limited"]
    assert acme.total == 10
    assert [(g.cpc_group, g["count"], round(g.share, 4)) for g in acme.top_groups] == [("G1", 4, 0.4), ("G2", 2, 0.2)]
    assert set(rows) == {"Acme Limited", "Acme Limited UK", "Borel Corporation", "ACME LIMITED"}


def test_agency_top_words(t):
    got = {r.fedagency_name: [(w.value, w["count"]) for w in r.top_words]
           for r in tx.agency_top_words(t["gov"], t["org"], 3).collect()}
    # Agency y funds only P1; stop words and the empty token are left out.
    assert got["y"] == [("bus", 1), ("cache", 1), ("coherency", 1)]
    assert got["x"] == [("bus", 3), ("cache", 2), ("coherency", 2)]


def test_detail_pair_counts_by_year(t):
    got = {(r.year, r.wordA, r.wordB): r["count"]
           for r in tx.detail_pair_counts_by_year(t["detail"], t["patent"], t["lines"], "L").collect()}
    # P1's two description rows meet in 2002 once per distinct patent row; P4's NULL text meets nothing.
    assert got[(2002, "b_s", "cache")] == 2
    assert got[(2004, "cache", "coherency")] == 1
    assert (None, "cache", "coherency") not in got


def test_ipc_cpc_concordance(spark, t):
    cpc = spark.createDataFrame([("P1", "G06F"), ("P1", "G06F"), ("P2", "H04L"), ("P3", "G06F"), ("P9", "G06F")],
                                "patent_id string, cpc_subclass string")
    got = {(r.IPC_number, r.cpc_subclass): (r.patents, r.joint, r.share)
           for r in cls.ipc_cpc_concordance(cpc, t["ipc"]).collect()}
    # P4's IPC code has a NULL part and is left out; P1's repeated row adds nothing.
    assert got == {("G06F9", "G06F"): (2, 1, 0.5), ("G06F9", "H04L"): (2, 1, 0.5), ("H04L1", "G06F"): (1, 1, 1.0)}


def test_assignee_type_cpc_profile(spark):
    assignee = spark.createDataFrame(
        [("P1", 2), ("P1", 4), ("P2", None), ("P2", 3), ("P3", 5)], "patent_id string, assignee_type int"
    )
    cpc = spark.createDataFrame([("P1", "G1"), ("P2", "G1"), ("P3", None), ("P4", "G2")], "patent_id string, cpc_group string")
    got = {(r.cpc_group, r.owner_kind): r["count"] for r in pf.assignee_type_cpc_profile(assignee, cpc).collect()}
    assert got == {("G1", "company"): 2, ("G1", "individual"): 1, ("G1", "other"): 1, (None, "individual"): 1}


def test_claims_by_year(spark):
    from patentlens.plans.quality import claims_by_year

    patent = spark.createDataFrame(
        [("P1", "2002-01-01", "utility", 10), ("P1", "2002-01-01", "utility", 10), ("P2", "2002-05-05", "utility", None),
         ("P3", "2002-06-06", "utility", 20), ("P4", "bad", "utility", 5), ("P5", "2003-01-01", None, 7)],
        "patent_id string, patent_date string, patent_type string, num_claims int",
    )
    got = {(r.year, r.patent_type): tuple(r)[2:] for r in claims_by_year(patent).collect()}
    # The repeated record counts once; the unreadable date is left out.
    assert got == {(2002, "utility"): (3, 2, 10, 15.0, 20, 30), (2003, None): (1, 1, 7, 7.0, 7, 7)}
