"""File-to-file jobs on CSV exports and keyword files written by each test."""

import json
import os

import pytest
from pyspark.sql import functions as F

from patentlens import jobs
from patentlens.plans import classification as cls
from patentlens.plans import gov_interest as gi
from patentlens.plans import portfolio as pf
from patentlens.plans import text as tx
from patentlens.sources.csv import write_csv
from tests import oracle
from tests.fixture_data import KEYWORD_VALUES, tables


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


@pytest.fixture(scope="module")
def exports(spark, t, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("exports"))
    paths = {name: write_csv(df, os.path.join(base, name)) for name, df in t.items() if name != "lines"}
    kw = os.path.join(base, "keywords")
    os.makedirs(kw)
    with open(os.path.join(kw, "L.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("\ufeff" + "\r\n".join(KEYWORD_VALUES) + "\r\n")
    paths["keywords"] = kw
    ids = os.path.join(base, "id_lists")
    os.makedirs(ids)
    with open(os.path.join(ids, "list1.csv"), "w") as f:
        f.write("note,patent_id\nx,P1\nx,P3\n")
    paths["id_folder"] = ids
    return paths


def same(a, b):
    return not oracle.diff(oracle.spark_rows(a), oracle.spark_rows(b))


def test_company_profile_job(spark, t, exports, scratch):
    got = jobs.assignee_cpc_profile_job(spark, exports["assignee"], exports["cpc"], scratch, "Acme Limited")
    assert same(got, pf.assignee_cpc_counts(t["assignee"], t["cpc"], "Acme Limited"))
    files = [f for f in os.listdir(os.path.join(scratch, "cpc_counts")) if f.endswith(".json")]
    first = [json.loads(line) for f in files for line in open(os.path.join(scratch, "cpc_counts", f))]
    assert {"cpc_group": "G1", "count": 5} in first


def test_jobs_refuse_to_overwrite(spark, exports, scratch):
    jobs.all_assignees_cpc_profile_job(spark, exports["assignee"], exports["cpc"], scratch)
    with pytest.raises(Exception):
        jobs.all_assignees_cpc_profile_job(spark, exports["assignee"], exports["cpc"], scratch)


def test_patents_before_job_and_sql_form(spark, t, exports, scratch):
    full = jobs.assignee_patents_before_job(spark, exports["assignee"], exports["patent"],
                                            os.path.join(scratch, "a"), "Acme Limited", 2005)
    assert [r.patent_id for r in full.collect()] == ["P2", "P2", "P1", "P1"]
    flat = jobs.assignee_patents_before_sql_job(spark, exports["assignee"], exports["patent"],
                                                os.path.join(scratch, "b"), "Acme Limited", 2005)
    assert flat.columns == ["patent_id", "disambig_assignee_organization", "patent_date"]
    assert sorted(r.patent_id for r in flat.collect()) == ["P1", "P1", "P2", "P2"]
    nested = spark.read.json(os.path.join(scratch, "b", "by_year"))
    assert sorted((r.year, r["count"]) for r in nested.collect()) == [(2002, 2), (2004, 2)]


def test_classification_jobs(spark, t, exports, scratch):
    top = jobs.ipc_top_cpc_job(spark, exports["assignee"], exports["cpc"], exports["ipc"],
                               os.path.join(scratch, "a"), "Acme Limited")
    assert same(top, cls.ipc_top_cpc(t["cpc"], t["ipc"], 5, cls.company_patents(t["assignee"], "Acme Limited")))
    years = jobs.year_top_cpc_job(spark, exports["patent"], exports["cpc"], os.path.join(scratch, "b"))
    assert same(years, cls.year_top_cpc(t["patent"], t["cpc"], 2002, 2005))


def test_competitor_report_job_writes_one_text_file(spark, exports, scratch):
    report = jobs.competitor_field_report_job(spark, exports["assignee"], exports["cpc"], exports["patent"],
                                              scratch, ["Acme Limited", "Borel"], "G1")
    folder = os.path.join(scratch, "report")
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) == 1
    text = open(os.path.join(folder, parts[0]), encoding="utf-8").read().split("\n")
    assert text[:-1] == [r.line for r in report.orderBy("line_no").collect()]


def test_class_count_job_csv_reads_back(spark, t, exports, scratch):
    got = jobs.rpc_class_count_job(spark, exports["gov"], exports["org"], scratch)
    assert same(got, gi.class_counts(t["gov"], t["org"]))


def test_regular_jobs_run_again_into_one_folder(spark, t, exports, scratch):
    for _ in range(3):
        got = jobs.rpc_class_count_job(spark, exports["gov"], exports["org"], scratch)
        assert same(got, gi.class_counts(t["gov"], t["org"]))
    assert sorted(os.listdir(scratch)) == ["class_counts", "run-2", "run-3"]
    for _ in range(2):
        assert same(jobs.csv_roundtrip_job(spark, t["gov"], os.path.join(scratch, "csv")), t["gov"])


def test_table_to_json_command_line_types_numbers(spark, scratch, capsys):
    with open(os.path.join(scratch, "a.csv"), "w") as f:
        f.write('patent_id,num_claims,title\n1,12,""\n2,,x\n')
    jobs.main(["table-to-json", os.path.join(scratch, "a.csv"), os.path.join(scratch, "out"),
               "--schema", "patent_id string, num_claims int, title string"])
    values = [json.loads(r.value) for r in spark.read.text(os.path.join(scratch, "out", "records")).collect()]
    assert values == [{"patent_id": "1", "num_claims": 12, "title": ""}, {"patent_id": "2", "title": "x"}]


def test_text_mining_job_writes_every_result(spark, t, exports, scratch):
    words = jobs.gov_interest_text_mining_job(spark, exports["gov"], exports["org"], exports["keywords"], scratch,
                                              code="R01A02", pair_list="L")
    assert same(words, tx.gov_word_counts(t["gov"], t["org"]))
    for name in ("class_counts", "class_flag", "class_flag_only", "pair_counts", "term_count",
                 "word_counts_no_stopwords", "class_word_counts"):
        assert os.path.isdir(os.path.join(scratch, name)), name
    assert spark.read.json(os.path.join(scratch, "term_count")).first()["count"] == 3


def test_keyword_pair_jobs(spark, t, exports, scratch):
    both = jobs.rpc_keyword_pair_job(spark, exports["gov"], exports["org"], exports["keywords"],
                                     os.path.join(scratch, "a"), "R01A02", "L")
    assert {(r.wordA, r.wordB): r["count"] for r in both.collect()} == {("b_s", "cache"): 3, ("cache", "coherency"): 2}
    summary = spark.read.json(os.path.join(scratch, "a", "summary")).first()
    assert (summary.class_rows, summary.matched_pairs) == (3, 2)
    either = jobs.description_keyword_pair_job(spark, exports["detail"], exports["keywords"],
                                               os.path.join(scratch, "b"), "L")
    assert same(either, tx.pair_counts_any(t["detail"], t["lines"], "L"))
    listed = jobs.id_list_keyword_pair_job(spark, exports["detail"], exports["id_folder"], exports["keywords"],
                                           os.path.join(scratch, "c"), "L")
    assert same(listed, tx.pair_counts_any(t["detail"], t["lines"], "L", ids=t["ids"]))
    ids = spark.read.json(os.path.join(scratch, "c", "patent_ids"))
    assert sorted(r.patent_id for r in ids.collect()) == ["P1", "P3"]


def test_weighted_search_command_line(spark, exports, scratch, capsys):
    jobs.main(["weighted-search", exports["detail"], scratch, "--word-a", "A", "--weight-a", "2.0",
               "--word-b", "B", "--weight-b", "1.0"])
    out = capsys.readouterr().out
    assert "P1" in out and "4.0" in out
    back = spark.read.json(os.path.join(scratch, "ranking"))
    assert sorted((r.patent_id, r.weightedCount) for r in back.collect()) == [("P1", 4.0), ("P2", 2.0)]


def test_table_to_json_job(spark, t, exports, scratch):
    out = jobs.table_to_json_job(spark, exports["patent"], scratch, schema=t["patent"].schema)
    parsed = sorted(tuple(json.loads(r.value).get(c) for c in t["patent"].columns) for r in out.collect())
    assert parsed == sorted(map(tuple, t["patent"].collect()))


def test_validation_job_writes_both_tables(spark, t, scratch):
    valid = jobs.patent_validation_job(spark, t["patent"], scratch)
    quarantine = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert sorted(r.patent_id for r in valid.collect()) == ["P1", "P2", "P3", "P5", "P6"]
    assert [r.patent_id for r in quarantine.collect()] == ["P4"]
    assert valid.where(F.col("grant_date").isNull()).count() == 0


def test_command_line_runs_other_jobs(spark, exports, scratch, capsys):
    jobs.main(["competitor-report", exports["assignee"], exports["cpc"], exports["patent"], scratch,
               "--names", "Acme Limited,Borel", "--group", "G1"])
    out = capsys.readouterr().out
    assert "The number of patents of Acme Limited in this specified field is 5." in out


def test_command_line_lists_every_job():
    with pytest.raises(SystemExit):
        jobs.main(["--help"])


def load(spark, base, tables, out):
    paths = {name: write_csv(spark.createDataFrame(rows, schema), f"{base}/{name}") for name, (rows, schema) in tables.items()}
    schemas = {name: spark.createDataFrame([], schema).schema for name, (_, schema) in tables.items()}
    return {r.table_name: tuple(r)[1:] for r in jobs.load_exports_job(spark, paths, out, schemas).collect()}


def test_load_exports(spark, scratch):
    patent = "patent_id string, patent_date string, num_claims int"
    assignee = "patent_id string, disambig_assignee_organization string"
    first = {
        "assignee": ([("P1", "Acme"), ("P1", "Acme"), (" P1", "Acme"), (None, "x"), ("P2", 'a "b",\nc'), ("P2", ""), ("P2", None), ("P2", None)], assignee),
        "patent": ([("P1", "d", 1), ("P1", "d", 2), ("P2", None, None), ("P2", None, None)], patent),
    }
    out = f"{scratch}/loaded"
    expected = {"assignee": (8, 2, 2, 4), "patent": (4, 1, 0, 3)}
    assert load(spark, f"{scratch}/1", first, out) == expected
    for _ in range(2):
        rows = jobs.loaded_table(spark, out, "assignee")
        assert {tuple(r) for r in rows.collect()} == {("P1", "Acme"), ("P2", 'a "b",\nc'), ("P2", ""), ("P2", None)}
        assert {tuple(r) for r in jobs.loaded_table(spark, out, "assignee", quarantined=True).collect()} == {(" P1", "Acme"), (None, "x")}
        assert jobs.loaded_table(spark, out, "patent").schema["num_claims"].dataType.simpleString() == "int"
        # A run that fails after its first table changes nothing for readers.
        with pytest.raises(Exception):
            jobs.load_exports_job(spark, {"patent": f"{scratch}/1/patent", "cpc": f"{scratch}/missing"}, out)
    assert load(spark, f"{scratch}/2", first | {"assignee": ([], assignee)}, out)["assignee"] == (0, 0, 0, 0)
    assert jobs.loaded_table(spark, out, "assignee").count() == 0
    with pytest.raises(ValueError):
        jobs.loaded_table(spark, f"{scratch}/other", "patent")


def test_load_exports_counts_rows_while_it_writes_them(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "new_work_dir", lambda _, label: f"{scratch}/{label}")
    tables = {
        "patent": ([("P1", "d")] * 3 + [("P2", None)], "patent_id string, patent_date string"),
        "cpc": ([("P3", None), ("P3", None), (None, "x"), (None, "x")], "patent_id string, cpc_group string"),
        "patent_ids": ([], "patent_id string"),
    }
    expected = {"patent": (4, 2, 0, 2), "cpc": (4, 2, 2, 0), "patent_ids": (0, 0, 0, 0)}
    assert load(spark, f"{scratch}/exports", tables, f"{scratch}/loaded") == expected
    # The written copy has no numbers of repeats: nothing counts them from it afterwards.
    assert spark.read.parquet(f"{scratch}/load-exports-staging/_staged/cpc").columns == ["patent_id", "cpc_group", "_orphan"]
