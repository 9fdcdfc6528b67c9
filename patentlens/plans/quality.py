"""Grant-record validation: exact repeats removed, dates parsed, bad dates set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentlens.functions.dates import grant_date


def validate_patents(patent: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct grant rows into (valid, quarantine).

    Rows repeating another row in every column are removed.  Valid rows get
    ``grant_date`` (the parsed date); rows whose date is NULL or unreadable go
    to quarantine with all their columns.  Corrected records (same id, other
    values differ) both stay: nothing picks a winner.  The two outputs
    together are exactly the distinct rows.
    """
    distinct = patent.distinct().withColumn("grant_date", grant_date("patent_date"))
    valid = distinct.where(F.col("grant_date").isNotNull())
    quarantine = distinct.where(F.col("grant_date").isNull()).drop("grant_date")
    return valid, quarantine


def claims_by_year(patent: DataFrame) -> DataFrame:
    """Claim-count statistics per grant year and patent type over distinct grant records.

    Exact repeats are removed first; records whose date cannot be read are
    left out; NULL types are a group of their own.  ``records`` counts the
    records, ``with_claims`` those with a claim count; ``min_claims``,
    ``mean_claims``, ``max_claims`` and ``total_claims`` describe those
    counts, to follow patent scope over time.  All are exact, mergeable
    aggregates computed with map-side partial aggregation.
    """
    from patentlens.functions.dates import grant_year

    rows = patent.distinct().select(
        grant_year("patent_date").alias("year"), "patent_type", F.col("num_claims").cast("long").alias("claims")
    ).where(F.col("year").isNotNull())
    return (
        rows.groupBy("year", "patent_type")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("claims").alias("with_claims"),
            F.min("claims").alias("min_claims"),
            F.avg("claims").alias("mean_claims"),
            F.max("claims").alias("max_claims"),
            F.sum("claims").alias("total_claims"),
        )
        .orderBy("year", F.asc_nulls_first("patent_type"))
    )


def checked_rows(rows: DataFrame, patents: DataFrame | None) -> DataFrame:
    """Rows that differ in some column (NULL equals NULL), with ``_copies`` and ``_orphan``.

    ``_copies`` counts how often a row was delivered.  ``_orphan`` marks rows whose
    ``patent_id`` is not among ``patents`` (distinct ids; None: no row is one).
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    if patents is None:
        return counted.withColumn("_orphan", F.lit(False))
    known = counted.join(patents.withColumn("_known", F.lit(True)), "patent_id", "left")
    return known.select(*rows.columns, "_copies", F.col("_known").isNull().alias("_orphan"))
