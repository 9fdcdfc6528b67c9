"""Each report against its reference SQL, run by DuckDB over the same Parquet tables."""

import pytest
from pyspark.sql import functions as F

from patentlens import reports
from patentlens.plans import classification, keyword_lists, owner_fields, owners, passages, themes
from tests import oracle

# Reference SQL file -> report that computes it.
REPORT_FOR_SQL = {
    "agency_class_counts": "agency_class_counts",
    "agency_top_words": "agency_top_words",
    "all_assignees_cpc_counts": "all_assignees_cpc_counts",
    "assignee_cpc_counts": "assignee_cpc_counts",
    "assignee_cpc_year_counts": "assignee_cpc_year_counts",
    "assignee_gov_interest_counts": "assignee_gov_interest_counts",
    "assignee_name_variants": "assignee_name_variants",
    "assignee_patents_before": "assignee_patents_before",
    "assignee_patents_by_year": "assignee_patents_by_year",
    "assignee_top_cpc_share": "assignee_top_cpc_share",
    "assignee_type_cpc_profile": "assignee_type_cpc_profile",
    "assignee_year_counts": "assignee_year_counts",
    "claims_by_year": "claims_by_year",
    "competitor_field_share_by_year": "competitor_field_share_by_year",
    "cpc_group_first_year": "cpc_group_first_year",
    "keyword_pair_lift": "keyword_pair_lift",
    "class_counts": "class_counts",
    "class_flag": "class_flag",
    "class_flag_only": "class_flag_only",
    "class_pair_counts": "class_pair_counts",
    "class_pair_counts_all_classes": "class_pair_counts_all_classes",
    "class_subset": "class_subset",
    "class_word_counts": "class_word_counts",
    "class_word_counts_all_classes": "class_word_counts_all_classes",
    "competitor_counts": "competitor_counts",
    "competitor_counts_by_year": "competitor_counts_by_year",
    "competitor_counts_contains": "competitor_counts_contains",
    "competitor_cpc_counts": "competitor_cpc_counts",
    "cpc_group_cooccurrence": "cpc_group_cooccurrence",
    "cpc_group_growth": "cpc_group_growth",
    "csv_roundtrip": "csv_roundtrip",
    "detail_keyword_pair_by_year": "detail_keyword_pair_by_year",
    "detail_word_counts": "detail_word_counts",
    "detail_word_patent_frequency": "detail_word_patent_frequency",
    "ipc_cpc_concordance": "ipc_cpc_concordance",
    "ipc_top_cpc": "ipc_top_cpc",
    "ipc_top_cpc_all": "ipc_top_cpc_all",
    "keyword_alerts": "streaming_keyword_alerts",
    "keyword_pairs_parse": "keyword_pairs_parse",
    "pair_counts_all": "pair_counts_all",
    "pair_counts_all_lists": "pair_counts_all_lists",
    "pair_counts_all_literal": "pair_counts_all_literal",
    "pair_counts_any": "pair_counts_any",
    "pair_counts_any_literal": "pair_counts_any_literal",
    "pair_counts_by_year": "pair_counts_by_year",
    "pair_counts_for_ids": "pair_counts_for_ids",
    "pair_patent_ids": "pair_patent_ids",
    "pair_patent_ids_matched": "pair_patent_ids_matched",
    "patent_profile": "patent_profile_json",
    "patent_validated": "patent_validated",
    "rpc_class_counts_by_year": "rpc_class_counts_by_year",
    "term_cooccurrence_by_year": "term_cooccurrence_by_year",
    "term_cooccurrence_count": "term_cooccurrence_count",
    "top_assignees_per_cpc_group": "top_assignees_per_cpc_group",
    "top_words_per_class": "top_words_per_class",
    "weighted_search": "weighted_search",
    "weighted_search_additive": "weighted_search_additive",
    "weighted_search_any": "weighted_search_any",
    "weighted_search_by_assignee": "weighted_search_by_assignee",
    "word_counts": "word_counts",
    "word_counts_no_stopwords": "word_counts_no_stopwords",
    "year_top_cpc": "year_top_cpc",
    "year_top_cpc_for_assignee": "year_top_cpc_for_assignee",
    "year_top_ipc": "year_top_ipc",
}

# Streaming runs in the streaming tests; here their reports run once over the whole table.
STREAMING_SQL = {
    "class_counts": "streaming_rpc_class_counts",
    "detail_word_counts": "streaming_word_counts",
    "assignee_cpc_counts": "streaming_assignee_cpc_counts",
    "year_top_cpc": "streaming_year_top_cpc",
}

COMPANY = "Norvale Limited"


def profile_of_one_delivery(patent, assignee, cpc):
    delivered = owner_fields.delivered_fields(patent, assignee, cpc)
    none = delivered.select(*owner_fields.FIELD, F.lit(0).cast("long").alias("patents"), "last_date").limit(0)
    return owner_fields.updated_profile(none, delivered, delivered)


# Reference SQL file -> the tables and the analysis that only jobs run.
ANALYSIS_FOR_SQL = {
    "closest_passages": (["detail_text"], passages.closest_passages),
    "closest_rivals": (["assignee", "cpc"], lambda a, c: owners.closest_rivals(a, c, COMPANY)),
    "co_owner_network": (["assignee"], owners.co_owner_network),
    "cpc_level_counts": (["cpc"], classification.cpc_level_counts),
    "emerging_terms": (["detail_text", "patent"], themes.emerging_terms),
    "owner_fields": (["patent", "assignee", "cpc"], profile_of_one_delivery),
    "portfolio_gaps": (["assignee", "cpc"], lambda a, c: owners.portfolio_gaps(a, c, COMPANY)),
    "similar_to_listed": (["detail_text", "patent_ids"], lambda d, i: themes.similar_to_listed(d, i.where("list_name = 'litigation.csv'"))),
    "suggested_classes": (["detail_text", "keyword_lines"], themes.suggested_classes),
    "typical_pairs": (["gov_interest"], keyword_lists.typical_pairs),
}


def check(spark, data_dir, sql_name, report_name):
    got = oracle.spark_rows(getattr(reports, report_name)(spark, str(data_dir)))
    want = oracle.duckdb_rows(oracle.reference_sql(sql_name), data_dir)
    msg = oracle.diff(got, want)
    assert not msg, msg
    return got


@pytest.mark.parametrize("sql_name", sorted(STREAMING_SQL))
def test_streaming_final_state_matches_reference_sql(spark, data_root, sql_name):
    check(spark, data_root / "sf0.01", sql_name, STREAMING_SQL[sql_name])
