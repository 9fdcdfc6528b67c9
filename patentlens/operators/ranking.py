"""Ordering, top-n and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    item_cols: Sequence[str],
    out_col: str,
) -> DataFrame:
    """The first ``k`` rows of each group, nested as an ordered array of structs.

    ``order`` must be a total order within a group (end it with the item
    key) so ties are cut the same way on every run.  The row-number filter
    lets Spark limit each group before the shuffle (``WindowGroupLimit``),
    so no more than ``k`` rows per group are ever collected.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    nested = ranked.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct("_rank", *item_cols))).alias("_items")
    )
    items = F.transform("_items", lambda x: F.struct(*[x[c].alias(c) for c in item_cols]))
    return nested.select(*group_cols, items.alias(out_col))


def top_n(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """First ``n`` rows in the given order (a per-partition top-n, then a merge)."""
    return df.orderBy(*order).limit(n)
