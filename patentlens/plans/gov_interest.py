"""Government-interest analyses: research class codes, agencies, terms.

The analysed rows are ``gov_interest JOIN gov_interest_org USING
(patent_id)``: one row per (record, agency row) pair.  Counting analyses use
:func:`~patentlens.operators.joins.gov_interest_rows`, which keeps each record
once with its agency multiplicity as ``weight`` instead of copying its text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentlens.functions.dates import grant_year
from patentlens.functions.text import all_terms_in_fields
from patentlens.operators.joins import by_patent, gov_interest_rows, row_counts
from patentlens.plans.portfolio import ORG

TEXT_FIELDS = ("abstract", "description")


def gov_interest_joined(gov: DataFrame, org: DataFrame) -> DataFrame:
    """The full joined rows: every column of both tables, ``patent_id`` once."""
    return gov.join(org, "patent_id")


def class_counts(gov: DataFrame, org: DataFrame) -> DataFrame:
    """Joined rows per research class code, compared exactly (NULL a group), largest first."""
    rows = gov_interest_rows(gov.select("patent_id", "rpc_num"), org)
    return (
        rows.groupBy("rpc_num")
        .agg(F.sum("weight").cast("bigint").alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_first("rpc_num"))
    )


def class_flag(gov: DataFrame, org: DataFrame, code: str, only_flagged: bool = False) -> DataFrame:
    """Joined rows with ``expiration time`` = 1 where the class equals ``code``, else 2.

    The column name is kept from the original report, where the flag stood in
    for a future expiry computation; no patent-term rule is applied.  With
    ``only_flagged`` only the rows flagged 1 are returned.
    """
    flag = F.when(F.col("rpc_num") == code, F.lit(1)).otherwise(F.lit(2))
    rows = gov_interest_joined(gov, org).withColumn("expiration time", flag)
    return rows.where(F.col("expiration time") == 1) if only_flagged else rows


def class_subset(gov: DataFrame, org: DataFrame, code: str) -> DataFrame:
    """Joined rows whose class field contains ``code`` case-sensitively (NULL never)."""
    return gov.where(F.col("rpc_num").contains(code)).join(org, "patent_id")


def agency_class_counts(gov: DataFrame, org: DataFrame) -> DataFrame:
    """Joined rows per (funding agency, class code)."""
    n_g = row_counts(gov.select("patent_id", "rpc_num"), ["patent_id", "rpc_num"], "n_g")
    n_o = row_counts(org.select("patent_id", "fedagency_name"), ["patent_id", "fedagency_name"], "n_o")
    return (
        n_g.join(n_o, "patent_id")
        .groupBy("fedagency_name", "rpc_num")
        .agg(F.sum(F.col("n_g") * F.col("n_o")).cast("bigint").alias("count"))
        .orderBy("fedagency_name", F.desc("count"), F.asc_nulls_first("rpc_num"))
    )


def patent_year_counts(patent: DataFrame) -> DataFrame:
    """``patent_id, year, n_p`` over whole-row-distinct patent rows (NULL year kept)."""
    years = by_patent(patent).distinct().select("patent_id", grant_year("patent_date").alias("year"))
    return row_counts(years, ["patent_id", "year"], "n_p", dealt=True)


def class_counts_by_year(gov: DataFrame, org: DataFrame, patent: DataFrame) -> DataFrame:
    """Joined gov-interest x agency x distinct patent rows per (class code, year)."""
    rows = gov_interest_rows(gov.select("patent_id", "rpc_num"), org)
    return (
        rows.join(patent_year_counts(patent), "patent_id")
        .groupBy("rpc_num", "year")
        .agg(F.sum(F.col("weight") * F.col("n_p")).cast("bigint").alias("count"))
        .orderBy(F.asc_nulls_first("rpc_num"), F.asc_nulls_first("year"))
    )


def assignee_gov_interest_counts(assignee: DataFrame, gov: DataFrame) -> DataFrame:
    """Per organisation, its distinct patents that have a government-interest record."""
    owners = by_patent(assignee.where(F.col(ORG).isNotNull()).select("patent_id", ORG)).distinct()
    funded = owners.join(gov.select("patent_id"), "patent_id", "left_semi")
    return (
        funded.groupBy(ORG)
        .agg(F.count(F.lit(1)).alias("patents"))
        .orderBy(F.desc("patents"), ORG)
    )


def term_cooccurrence_count(gov: DataFrame, org: DataFrame, terms: Sequence[str]) -> DataFrame:
    """One row: joined rows where every literal term occurs in abstract or description."""
    rows = gov_interest_rows(gov.select("patent_id", *TEXT_FIELDS), org)
    hit = rows.where(all_terms_in_fields(terms, TEXT_FIELDS))
    return hit.agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("count"))


def term_cooccurrence_by_year(
    gov: DataFrame, org: DataFrame, patent: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Per grant year (NULL a year), joined rows holding every term; years without any are absent."""
    rows = gov_interest_rows(gov.select("patent_id", *TEXT_FIELDS), org)
    hit = rows.where(all_terms_in_fields(terms, TEXT_FIELDS)).select("patent_id", "weight")
    return (
        hit.join(patent_year_counts(patent), "patent_id")
        .groupBy("year")
        .agg(F.sum(F.col("weight") * F.col("n_p")).cast("bigint").alias("count"))
        .orderBy(F.asc_nulls_first("year"))
    )
