"""Join building blocks.

Equi-joins are left to Spark: with adaptive execution it broadcasts a side
that turns out small at run time and otherwise shuffles both sides, splitting
skewed partitions.  Only sides whose size is checked here are broadcast by
hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count this package broadcasts by hint (keyword words, class codes).
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast_parts(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, key: str | None = None) -> list[DataFrame]:
    """Split a small table into parts that are each safe to broadcast.

    The row count is checked first.  A table within ``max_rows`` comes back
    whole; a larger one comes back as hash-split parts of about ``max_rows``
    rows, so that callers can broadcast each part in turn and union the
    results: nothing is dropped, and no broadcast grows with the input.
    """
    n = df.count()
    if n <= max_rows:
        return [F.broadcast(df)]
    parts = -(-n // max_rows)
    bucket = F.pmod(F.xxhash64(*(df.columns if key is None else [key])), F.lit(parts))
    tagged = df.withColumn("_part", bucket)
    return [F.broadcast(tagged.where(F.col("_part") == i).drop("_part")) for i in range(parts)]


def by_patent(df: DataFrame) -> DataFrame:
    """Rows dealt out by patent, so that grouping and the join that follows shuffle once.

    Grouping by (patent, code) alone would deal rows out by both and the join
    would have to do it again by patent.
    """
    return df.repartition("patent_id")


def row_counts(df: DataFrame, keys: list[str], name: str, dealt: bool = False) -> DataFrame:
    """Rows per key, as a multiplicity column for later weighted joins on ``patent_id``.

    ``dealt`` says that the rows come from :func:`by_patent` already.
    """
    if "patent_id" in keys and len(keys) > 1 and not dealt:
        df = by_patent(df)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def join_spread(rows: DataFrame, facts: DataFrame, key: str, by: str, how: str = "inner", parts: int = 64) -> DataFrame:
    """``rows`` joined to ``facts``, which has one row per key, where few keys may hold most rows.

    Rows of one key are dealt to ``parts`` groups by the column ``by``, and each
    fact is copied only to the groups that hold its key, so no task gets all
    rows of a key.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(parts)))
    copied = dealt.select(key, "_part").distinct().join(facts, key)
    return dealt.join(copied, [key, "_part"], how).drop("_part")


def gov_interest_rows(gov: DataFrame, org: DataFrame) -> DataFrame:
    """Government-interest rows weighted by their agency rows.

    The joined table ``gov_interest JOIN gov_interest_org USING (patent_id)``
    repeats each text once per agency row.  Instead of copying the text,
    each ``gov_interest`` row is kept once with ``weight`` = the number of
    agency rows of its patent; patents without an agency row drop out, as in
    the inner join.  Counts over the join are sums of ``weight``.
    """
    n_org = row_counts(org.select("patent_id"), ["patent_id"], "weight")
    return gov.join(n_org, "patent_id")


def text_key(*cols: str) -> list:
    """Columns that identify a row's text without carrying it.

    Two independent hashes (64 + 32 bits) of the text fields, used together
    with the patent id, so that repeated identical rows share one key.
    """
    return [F.xxhash64(*cols).alias("_tk1"), F.hash(*cols).alias("_tk2")]


TEXT_KEY = ["patent_id", "_tk1", "_tk2"]
