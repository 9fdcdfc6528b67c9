"""Approximate reports against exact answers computed here."""

from pyspark.sql import functions as F

from patentlens.plans import classification as cls
from patentlens.plans import text as tx


def test_distinct_patents_per_group_within_bounds(spark, data_root):
    cpc = spark.read.parquet(str(data_root / "sf0.1" / "cpc.parquet"))
    # Widen the largest group well past the exact-list range with made-up patent ids.
    extra = spark.range(30000).select(F.concat(F.lit("X"), F.col("id").cast("string")).alias("patent_id"),
                                      F.lit("G06F12/0815").alias("cpc_group"))
    cpc = cpc.select("patent_id", "cpc_group").unionByName(extra)
    exact = cpc.where(F.col("cpc_group").isNotNull()).groupBy("cpc_group").agg(
        F.countDistinct("patent_id").alias("exact"))
    joined = exact.join(cls.approx_distinct_patents_per_cpc_group(cpc), "cpc_group", "full")
    bad = joined.where(
        F.col("patents").isNull() | F.col("exact").isNull() | (F.col("patents") < 1)
        | ((F.col("exact") < 100) & (F.col("patents") != F.col("exact")))
        | (F.abs(F.col("patents") - F.col("exact")) > 0.05 * F.col("exact"))
    )
    assert bad.count() == 0
    assert joined.where(F.col("exact") > 10000).count() == 1


def test_top_words_within_bounds(spark, data_root):
    detail = spark.read.parquet(str(data_root / "sf0.01" / "detail_text.parquet"))
    exact = {r.value: r["count"] for r in tx.detail_word_counts(detail).collect()}
    top = {r.value: r["count"] for r in tx.approx_top_words(detail, 100).collect()}
    kth = sorted(exact.values(), reverse=True)[99]
    assert len(top) == 100
    assert all(abs(c - exact[w]) <= 0.01 * exact[w] for w, c in top.items())
    assert all(w in top for w, c in exact.items() if c > 1.02 * kth)
    assert all(exact[w] >= 0.98 * kth for w in top)
