"""Physical plans: no Python evaluation, filters reach the scan, small sides broadcast."""

import pytest

from patentlens import reports

BATCH_REPORTS = [
    "assignee_cpc_counts", "competitor_counts", "competitor_counts_by_year", "assignee_cpc_year_counts",
    "top_assignees_per_cpc_group", "ipc_top_cpc_all", "year_top_cpc", "year_top_ipc", "cpc_group_cooccurrence",
    "class_counts", "agency_class_counts", "word_counts", "detail_word_counts", "weighted_search",
    "term_cooccurrence_count", "approx_distinct_patents_per_cpc_group", "approx_top_words", "patent_profile",
    "keyword_pairs_parse",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_evaluation(spark, data_root, name):
    text = plan(getattr(reports, name)(spark, str(data_root / "sf0.01")))
    assert "Python" not in text and "ArrowEval" not in text


def test_company_filter_pushed_to_scan(spark, data_root):
    text = plan(reports.assignee_cpc_counts(spark, str(data_root / "sf0.01")))
    assert "StringContains(disambig_assignee_organization," in text


def test_group_filter_pushed_to_scan(spark, data_root):
    text = plan(reports.competitor_counts(spark, str(data_root / "sf0.01")))
    assert "EqualTo(cpc_group," in text


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan(reports.assignee_cpc_counts(spark, str(data_root / "sf0.01")))
    assert "ReadSchema: struct<patent_id:string,disambig_assignee_organization:string>" in text
    assert "ReadSchema: struct<patent_id:string,cpc_group:string>" in text


def test_top_k_limits_groups_before_collecting(spark, data_root):
    text = plan(reports.year_top_cpc(spark, str(data_root / "sf0.01")))
    assert "WindowGroupLimit" in text


def test_keyword_words_are_the_broadcast_side(spark, data_root):
    from pyspark.sql import functions as F

    from patentlens.functions.text import word_in_any
    from patentlens.operators.joins import bounded_broadcast_parts

    texts = spark.read.parquet(str(data_root / "sf0.01" / "gov_interest.parquet"))
    words = spark.createDataFrame([("cache",), ("b_s",)], "word string")
    (part,) = bounded_broadcast_parts(words)
    joined = texts.join(part, word_in_any(["abstract", "description"], F.col("word")))
    assert "BroadcastNestedLoopJoin BuildRight" in plan(joined)


def test_large_word_tables_are_split(spark):
    from patentlens.operators.joins import bounded_broadcast_parts

    words = spark.range(250).selectExpr("cast(id as string) as word")
    parts = bounded_broadcast_parts(words, max_rows=100)
    assert len(parts) == 3
    assert sorted(r.word for p in parts for r in p.collect()) == sorted(r.word for r in words.collect())
