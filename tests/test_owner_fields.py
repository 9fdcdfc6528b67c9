"""The stored profile of technology fields over several deliveries of made-up grants."""

import datetime

from patentlens import jobs
from patentlens.sources.csv import write_csv

ORG = "disambig_assignee_organization"


def deliver(spark, folder, grants, owners, fields):
    """One delivery as CSV exports."""
    return [
        write_csv(spark.createDataFrame(grants, "patent_id string, patent_date string"), f"{folder}/patent"),
        write_csv(spark.createDataFrame(owners, f"patent_id string, {ORG} string"), f"{folder}/assignee"),
        write_csv(spark.createDataFrame(fields, "patent_id string, cpc_subclass string"), f"{folder}/cpc"),
    ]


def rows(df):
    return {tuple(r)[:2]: tuple(r)[2:] for r in df.collect()}


def test_deliveries_add_up(spark, scratch):
    first = deliver(
        spark, f"{scratch}/1",
        [("1", "2001-02-03"), ("1", "2001-02-03"), ("2", "unknown"), ("D3", "2003-1-1")],
        [("1", "Acme"), ("1", "Acme"), ("1", "Borel"), ("2", "Acme"), ("D3", None), ("9", "Acme")],
        [("1", "G06F"), ("1", "G06F"), ("1", None), ("2", "H04L"), ("D3", "G06F"), ("9", "G06F")],
    )
    second = deliver(
        spark, f"{scratch}/2",
        [("1", "2002-02-03"), ("4", "2024-01-02")],
        [("1", "Acme"), ("1", "Borel"), ("4", "Acme"), ("4", "Cray")],
        [("1", "G06F"), ("4", "G06F")],
    )
    store = f"{scratch}/store"
    day = datetime.date
    start = {("Acme", "G06F"): (1, day(2001, 2, 3)), ("Borel", "G06F"): (1, day(2001, 2, 3)), ("Acme", "H04L"): (1, None)}
    assert rows(jobs.weekly_update_job(spark, *first, store)) == start
    both = {
        ("Acme", "G06F"): (2, day(2024, 1, 2)), ("Borel", "G06F"): (1, day(2002, 2, 3)),
        ("Acme", "H04L"): (1, None), ("Cray", "G06F"): (1, day(2024, 1, 2)),
    }
    assert rows(jobs.weekly_update_job(spark, *second, store)) == both
    for again in (second, first):
        assert rows(jobs.weekly_update_job(spark, *again, store)) == both
    assert rows(jobs.newest_result(spark, store)) == both
