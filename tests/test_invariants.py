"""Laws that tie reports together, checked on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from patentlens import reports


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.01")


def counts(df, *keys):
    return {tuple(r[k] for k in keys): r["count"] for r in df.collect()}


def test_competitor_counts_sum_over_years(spark, sf):
    total = counts(reports.competitor_counts(spark, sf), "assignee")
    by_year = reports.competitor_counts_by_year(spark, sf).groupBy("assignee").agg(F.sum("count").alias("count"))
    summed = counts(by_year, "assignee")
    assert all(summed.get(k, 0) == v for k, v in total.items())
    assert any(v > 0 for v in total.values())


def test_contains_at_least_exact(spark, sf):
    exact = counts(reports.competitor_counts(spark, sf), "assignee")
    loose = counts(reports.competitor_counts_contains(spark, sf), "assignee")
    assert exact.keys() == loose.keys()
    assert all(loose[k] >= exact[k] for k in exact)


def test_either_word_at_least_both_words(spark, sf):
    from patentlens.plans import text as tx

    detail = spark.read.parquet(f"{sf}/detail_text.parquet")
    lines = spark.read.parquet(f"{sf}/keyword_lines.parquet")
    # Both-word counts over the same description rows, as government-interest-shaped rows.
    as_gov = detail.select("patent_id", F.lit(None).cast("string").alias("rpc_num"),
                           F.col("description_text").alias("abstract"), F.lit(None).cast("string").alias("description"))
    org = detail.select("patent_id").distinct()
    both = counts(tx.pair_counts_all(as_gov, org, lines, "R01A02"), "wordA", "wordB")
    either = counts(tx.pair_counts_any(detail, lines, "R01A02"), "wordA", "wordB")
    assert both and all(either[k] >= v for k, v in both.items())


def test_stop_words_removed_exactly(spark, sf):
    full = counts(reports.word_counts(spark, sf), "value")
    kept = counts(reports.word_counts_no_stopwords(spark, sf), "value")
    from patentlens.functions.text import STOP_WORDS

    assert kept == {k: v for k, v in full.items() if k[0] not in STOP_WORDS}


def test_literal_pairs_never_exceed_wildcard_pairs(spark, sf):
    wild = counts(reports.pair_counts_all(spark, sf), "wordA", "wordB")
    literal = counts(reports.pair_counts_all_literal(spark, sf), "wordA", "wordB")
    assert all(wild.get(k, 0) >= v for k, v in literal.items())


def test_all_lists_include_single_list(spark, sf):
    all_lists = reports.pair_counts_all_lists(spark, sf).where(F.col("list_name") == "R01A01")
    assert counts(all_lists, "wordA", "wordB") == counts(reports.pair_counts_all(spark, sf), "wordA", "wordB")


def test_all_classes_include_single_class(spark, sf):
    pairs = reports.class_pair_counts_all_classes(spark, sf).where(F.col("list_name") == "R01A02")
    assert counts(pairs, "wordA", "wordB") == counts(reports.class_pair_counts(spark, sf), "wordA", "wordB")
    words = reports.class_word_counts_all_classes(spark, sf).where(F.col("class") == "R01A02")
    assert counts(words, "value") == counts(reports.class_word_counts(spark, sf), "value")


def test_validated_plus_quarantine_is_distinct_rows(spark, sf, scratch):
    from patentlens.plans.quality import validate_patents

    patent = spark.read.parquet(f"{sf}/patent.parquet")
    valid, quarantine = validate_patents(patent)
    assert valid.drop("grant_date").unionByName(quarantine).exceptAll(patent.distinct()).count() == 0
    assert valid.count() + quarantine.count() == patent.distinct().count()
    assert quarantine.count() > 0


def test_matched_ids_subset_of_reported_ids(spark, sf):
    all_ids = {r.patent_id for r in reports.pair_patent_ids(spark, sf).collect()}
    matched = {r.patent_id for r in reports.pair_patent_ids_matched(spark, sf).collect()}
    assert matched <= all_ids


def test_agency_counts_sum_to_class_counts(spark, sf):
    per_agency = reports.agency_class_counts(spark, sf).groupBy("rpc_num").agg(F.sum("count").alias("count"))
    assert counts(per_agency, "rpc_num") == counts(reports.class_counts(spark, sf), "rpc_num")


def test_table_to_json_round_trip(spark, sf):
    patent = spark.read.parquet(f"{sf}/patent.parquet")
    parsed = reports.table_to_json(spark, sf).select(F.from_json("value", patent.schema).alias("r")).select("r.*")
    assert parsed.exceptAll(patent).count() == 0 and patent.exceptAll(parsed).count() == 0
