"""Classification analyses: leading classes per year or per class of another scheme.

Co-occurrence counts (every CPC row of a patent paired with every IPC row)
are computed from per-patent code counts: ``count(ipc, cpc) = sum over
patents of n_ipc * n_cpc``.  This never materialises the per-patent product
of rows, and repeated rows cost one multiplication instead of a copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentlens.functions.codes import ipc_number
from patentlens.functions.dates import grant_year
from patentlens.operators.joins import by_patent, row_counts
from patentlens.operators.ranking import top_k_per_group
from patentlens.plans.portfolio import ORG, _org_contains
from patentlens.session import saved


def company_patents(assignee: DataFrame, name: str) -> DataFrame:
    """Distinct ids of patents with an owner whose organisation contains ``name``."""
    return assignee.where(_org_contains(name)).select("patent_id").distinct()


def _cpc_counts(cpc: DataFrame, patents: DataFrame | None) -> DataFrame:
    rows = cpc.select("patent_id", "cpc_group")
    if patents is not None:
        rows = rows.join(patents, "patent_id", "left_semi")
    return row_counts(rows, ["patent_id", "cpc_group"], "n_c")


def ipc_top_cpc(cpc: DataFrame, ipc: DataFrame, k: int = 5, patents: DataFrame | None = None) -> DataFrame:
    """For each IPC code, the ``k`` CPC groups co-occurring with it most.

    Optionally restricted to ``patents`` (distinct ids, e.g. one company's).
    The IPC code is NULL when any part is; NULL codes and groups are groups.
    Ties are cut by CPC group ascending, NULL first.
    """
    codes = ipc.select("patent_id", ipc_number().alias("IPC_number"))
    if patents is not None:
        codes = codes.join(patents, "patent_id", "left_semi")
    n_i = row_counts(codes, ["patent_id", "IPC_number"], "n_i")
    counts = (
        n_i.join(_cpc_counts(cpc, patents), "patent_id")
        .groupBy("IPC_number", "cpc_group")
        .agg(F.sum(F.col("n_i") * F.col("n_c")).cast("bigint").alias("count"))
    )
    return top_k_per_group(
        counts, ["IPC_number"], [F.desc("count"), F.asc_nulls_first("cpc_group")], k,
        ["cpc_group", "count"], "cpc_counts",
    )


def _distinct_patent_years(patent: DataFrame, lo: int, hi: int, patents: DataFrame | None) -> DataFrame:
    """``patent_id, year, n_p`` over whole-row-distinct patent rows dated lo..hi.

    Exact repeats are removed over every column first; corrected records
    (same id, other values differ) both stay.
    """
    rows = by_patent(patent).distinct()
    if patents is not None:
        rows = rows.join(patents, "patent_id", "left_semi")
    dated = rows.select("patent_id", grant_year("patent_date").alias("year")).where(F.col("year").between(lo, hi))
    return row_counts(dated, ["patent_id", "year"], "n_p", dealt=True)


def year_top_cpc(
    patent: DataFrame, cpc: DataFrame, lo: int, hi: int, k: int = 5, patents: DataFrame | None = None
) -> DataFrame:
    """For each grant year in lo..hi, the ``k`` most frequent CPC groups."""
    counts = (
        _distinct_patent_years(patent, lo, hi, patents)
        .join(_cpc_counts(cpc, patents), "patent_id")
        .groupBy("year", "cpc_group")
        .agg(F.sum(F.col("n_p") * F.col("n_c")).cast("bigint").alias("count"))
    )
    return top_k_per_group(
        counts, ["year"], [F.desc("count"), F.asc_nulls_first("cpc_group")], k, ["cpc_group", "count"], "cpc_counts"
    ).orderBy("year")


def year_top_ipc(patent: DataFrame, ipc: DataFrame, lo: int, hi: int, k: int = 5) -> DataFrame:
    """For each grant year in lo..hi, the ``k`` most frequent IPC codes."""
    n_i = row_counts(ipc.select("patent_id", ipc_number().alias("IPC_number")), ["patent_id", "IPC_number"], "n_i")
    counts = (
        _distinct_patent_years(patent, lo, hi, None)
        .join(n_i, "patent_id")
        .groupBy("year", "IPC_number")
        .agg(F.sum(F.col("n_p") * F.col("n_i")).cast("bigint").alias("count"))
    )
    return top_k_per_group(
        counts, ["year"], [F.desc("count"), F.asc_nulls_first("IPC_number")], k, ["IPC_number", "count"], "ipc_counts"
    ).orderBy("year")


def cpc_group_cooccurrence(cpc: DataFrame) -> DataFrame:
    """Patents per unordered pair of distinct CPC groups assigned to the same patent.

    Each patent's groups are de-duplicated first, so repeats add nothing; the
    pairs are a self-join of the (patent, group) set on the patent id with
    ``group_a < group_b``.  A patent with n groups yields n(n-1)/2 pairs --
    that is the result's own size, not an intermediate blow-up.
    """
    sets = by_patent(cpc.where(F.col("cpc_group").isNotNull()).select("patent_id", "cpc_group")).distinct()
    a = sets.select("patent_id", F.col("cpc_group").alias("group_a"))
    b = sets.select("patent_id", F.col("cpc_group").alias("group_b"))
    return (
        a.join(b, "patent_id")
        .where(F.col("group_a") < F.col("group_b"))
        .groupBy("group_a", "group_b")
        .agg(F.count(F.lit(1)).alias("patents"))
    )


def approx_distinct_patents_per_cpc_group(cpc: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct patents per non-NULL CPC group, from mergeable HLL sketches.

    Each task builds one small sketch per group and sketches merge in the
    shuffle, so the cost is one pass and a few kilobytes per group whatever
    the group's size.  With ``lg_config_k=14`` the relative standard error
    is about 0.8%; small groups stay in the sketch's exact list mode.
    """
    sketches = cpc.where(F.col("cpc_group").isNotNull()).groupBy("cpc_group").agg(
        F.hll_sketch_agg("patent_id", lg_config_k).alias("sketch")
    )
    return sketches.select("cpc_group", F.hll_sketch_estimate("sketch").cast("bigint").alias("patents"))


def patent_profiles(patent: DataFrame, assignee: DataFrame, cpc: DataFrame, ipc: DataFrame) -> DataFrame:
    """One nested profile per patent id of ``patent``: dates, owners, CPC groups, IPC codes.

    Each list holds distinct non-NULL values in ascending order and is empty,
    not NULL, when there are none.  Every side is aggregated per patent
    before the joins, so all four aggregates share one partitioning by id.
    """

    def values(df: DataFrame, value, name: str) -> DataFrame:
        return df.groupBy("patent_id").agg(F.array_sort(F.collect_set(value)).alias(name))

    base = values(patent, F.col("patent_date"), "patent_dates")
    parts = [
        values(assignee, F.col(ORG), "assignees"),
        values(cpc, F.col("cpc_group"), "cpc_groups"),
        values(ipc, ipc_number(), "ipc_numbers"),
    ]
    out = base
    for p in parts:
        out = out.join(p, "patent_id", "left")
    empty = F.array().cast("array<string>")
    return out.select(
        "patent_id",
        "patent_dates",
        *[F.coalesce(c, empty).alias(c) for c in ("assignees", "cpc_groups", "ipc_numbers")],
    )


def cpc_group_growth(patent: DataFrame, cpc: DataFrame) -> DataFrame:
    """Joined rows per CPC group and grant year, with the previous year's count and the change.

    Rows are whole-row-distinct patent rows joined with CPC rows on the
    patent id (repeats multiply); rows without a readable year or with a
    NULL group are left out.  ``previous`` is the count of the calendar year
    before (0 when the group had no rows then) and ``change`` the difference,
    so rising and falling technology fields stand out.  The previous year is
    found with an equi-join on (group, year - 1) over the small count table.
    """
    n_p = row_counts(
        by_patent(patent).distinct().select("patent_id", grant_year("patent_date").alias("year")).where(F.col("year").isNotNull()),
        ["patent_id", "year"], "n_p", dealt=True,
    )
    counts = (
        n_p.join(_cpc_counts(cpc.where(F.col("cpc_group").isNotNull()), None), "patent_id")
        .groupBy("cpc_group", "year")
        .agg(F.sum(F.col("n_p") * F.col("n_c")).cast("bigint").alias("count"))
    )
    before = counts.select("cpc_group", (F.col("year") + 1).alias("year"), F.col("count").alias("previous"))
    return (
        counts.join(before, ["cpc_group", "year"], "left")
        .select("cpc_group", "year", "count", F.coalesce("previous", F.lit(0)).cast("bigint").alias("previous"))
        .withColumn("change", F.col("count") - F.col("previous"))
        .orderBy("cpc_group", "year")
    )


def cpc_group_first_year(patent: DataFrame, cpc: DataFrame) -> DataFrame:
    """Joined rows per CPC group and grant year, with the group's first year.

    Rows are whole-row-distinct patent rows joined with CPC rows (repeats
    multiply); rows without a readable year are left out and a NULL group is a
    group.  Shows when a technology field emerged and how it grew since.
    """
    years = by_patent(patent).distinct().select("patent_id", grant_year("patent_date").alias("year"))
    n_p = row_counts(years.where(F.col("year").isNotNull()), ["patent_id", "year"], "n_p", dealt=True)
    counts = (
        n_p.join(_cpc_counts(cpc, None), "patent_id")
        .groupBy("cpc_group", "year")
        .agg(F.sum(F.col("n_p") * F.col("n_c")).cast("bigint").alias("count"))
    )
    first = F.min("year").over(Window.partitionBy("cpc_group"))
    return counts.select("cpc_group", first.alias("first_year"), "year", "count")


def assignee_top_cpc_share(assignee: DataFrame, cpc: DataFrame, k: int = 5) -> DataFrame:
    """Each organisation's ``k`` largest CPC groups and their share of its joined rows.

    Joined rows are assignee x CPC pairs on the patent id (repeats multiply),
    NULL organisations and groups left out.  ``total`` is the organisation's
    joined rows; each listed group carries its count and ``share`` =
    count / total, ordered by count descending then group.  The ranking
    limits each organisation to ``k`` rows before they are collected.
    """
    n_a = row_counts(assignee.where(F.col(ORG).isNotNull()).select("patent_id", ORG), ["patent_id", ORG], "n_a")
    n_c = _cpc_counts(cpc.where(F.col("cpc_group").isNotNull()), None)
    counts = n_a.join(n_c, "patent_id").groupBy(ORG, "cpc_group").agg(
        F.sum(F.col("n_a") * F.col("n_c")).cast("bigint").alias("count")
    )
    totals = counts.groupBy(ORG).agg(F.sum("count").cast("bigint").alias("total"))
    shares = counts.join(totals, ORG).withColumn("share", F.col("count") / F.col("total"))
    top = top_k_per_group(shares, [ORG], [F.desc("count"), F.asc("cpc_group")], k,
                          ["cpc_group", "count", "share"], "top_groups")
    return top.join(totals, ORG).select(ORG, "total", "top_groups")


def ipc_cpc_concordance(cpc: DataFrame, ipc: DataFrame) -> DataFrame:
    """For each IPC code, the share of its patents that carry each CPC subclass.

    A patent belongs to an IPC code (section, class, subclass and main group
    run together; rows with a NULL part are left out) and to a CPC subclass
    when it has such rows; repeats add nothing.  ``patents`` counts the IPC
    code's distinct patents, ``joint`` those also in the subclass, and
    ``share`` = joint / patents.  Both sides are made distinct per patent
    before the join, so the join yields each (code, subclass, patent) once.
    """
    codes = by_patent(ipc.select("patent_id", ipc_number().alias("IPC_number")).where(F.col("IPC_number").isNotNull())).distinct()
    subclasses = by_patent(cpc.select("patent_id", "cpc_subclass").where(F.col("cpc_subclass").isNotNull())).distinct()
    sizes = codes.groupBy("IPC_number").agg(F.count(F.lit(1)).alias("patents"))
    joint = codes.join(subclasses, "patent_id").groupBy("IPC_number", "cpc_subclass").agg(
        F.count(F.lit(1)).alias("joint")
    )
    return (
        joint.join(sizes, "IPC_number")
        .select("IPC_number", "cpc_subclass", "patents", "joint", (F.col("joint") / F.col("patents")).alias("share"))
        .orderBy("IPC_number", F.desc("joint"), "cpc_subclass")
    )


# The levels of the CPC scheme from the top, and the column of each level's codes.
CPC_LEVELS = {"section": "cpc_section", "class": "cpc_class", "subclass": "cpc_subclass", "group": "cpc_group"}


def cpc_level_counts(cpc: DataFrame) -> DataFrame:
    """Distinct patents per code at every level of the CPC scheme, and their share of all patents.

    All levels and the total come from one scan by grouping sets.  Codes are
    compared exactly; NULL codes are left out.
    """
    columns = list(CPC_LEVELS.values())
    counts = saved(
        cpc.groupingSets([[c] for c in columns] + [[]], *columns).agg(F.grouping_id().alias("away"), F.count_distinct("patent_id").alias("patents"))
    )
    # A bit of ``away`` is set for every column that a row is not grouped by, the first column's the highest.
    every = 2 ** len(columns) - 1
    levels = [F.when(F.col("away") == every - 2 ** (len(columns) - 1 - i), F.lit(i)) for i in range(len(columns))]
    total = counts.where(F.col("away") == every).select("patents").scalar()
    return (
        counts.select(F.coalesce(*levels).alias("place"), F.coalesce(*columns).alias("code"), "patents")
        .where("place IS NOT NULL AND code IS NOT NULL")
        .orderBy("place", F.desc("patents"), "code")
        .select(F.get(F.array(*map(F.lit, CPC_LEVELS)), F.col("place")).alias("level"), "code", "patents", (F.col("patents") / total).alias("share"))
    )
