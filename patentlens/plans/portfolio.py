"""Portfolio analyses: which classes a company patents in, when, against whom.

Counts are of *joined rows*, as in the classic assignee x CPC x patent
joins: a patent with two matching owner rows counts twice, repeated rows
multiply.  Rather than materialising those products, each side is first
reduced to a per-patent multiplicity (map-side partial aggregation shrinks
repeated and hot keys before any shuffle), and counts are sums of products
of multiplicities.  Filters on names, groups and years sit on the scans so
Parquet can skip data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentlens.functions.dates import grant_year
from patentlens.operators.joins import by_patent, row_counts

ORG = "disambig_assignee_organization"


def _org_contains(name: str) -> Column:
    """Case-sensitive substring filter on the organisation; a NULL name never passes.

    Left as a bare ``contains`` so that Spark pushes it into the scan.
    """
    return F.col(ORG).contains(name)


def _names_table(anchor: DataFrame, names: Sequence[str], labels: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct name, in the given order, with ``idx`` and ``label``."""
    seen: dict[str, str] = {}
    for i, n in enumerate(names):
        seen.setdefault(n, labels[i] if labels else n)
    rows = [F.struct(F.lit(i).alias("idx"), F.lit(n).alias("assignee"), F.lit(lab).alias("label"))
            for i, (n, lab) in enumerate(seen.items())]
    return anchor.sparkSession.range(1).select(F.inline(F.array(*rows)))


def _owner_matches(assignee: DataFrame, names: Sequence[str], match: str) -> DataFrame:
    """``patent_id, assignee, n_a``: owner rows per patent credited to each name.

    ``exact`` credits a row to a name equal to its organisation; ``contains``
    to every name the organisation contains (so one row may count for two).
    """
    if match not in ("exact", "contains"):
        raise ValueError("match must be 'exact' or 'contains'")
    org = F.col(ORG)
    arr = F.array(*[F.lit(n) for n in dict.fromkeys(names)])
    if match == "exact":
        rows = assignee.where(org.isin(list(dict.fromkeys(names)))).select("patent_id", org.alias("assignee"))
    else:
        hit = F.filter(arr, lambda n: F.coalesce(org.contains(n), F.lit(False)))
        rows = assignee.where(F.exists(arr, lambda n: F.coalesce(org.contains(n), F.lit(False)))).select(
            "patent_id", F.explode(hit).alias("assignee")
        )
    return row_counts(rows, ["patent_id", "assignee"], "n_a")


def _only(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose patent is among ``ids``: a semi-join before any aggregation.

    ``ids`` is the small set of patents a report is about (one company's,
    or one CPC group's competitors'), so Spark can broadcast it and the large
    table is filtered where it is read instead of being aggregated whole.
    """
    return df.join(ids.select("patent_id").distinct(), "patent_id", "left_semi")


def _patent_counts(patent: DataFrame, by_year: bool = False) -> DataFrame:
    """``patent_id[, year], n_p``: patent rows per id (and grant year)."""
    if by_year:
        return row_counts(patent.select("patent_id", grant_year("patent_date").alias("year")),
                          ["patent_id", "year"], "n_p")
    return row_counts(patent.select("patent_id"), ["patent_id"], "n_p")


def _sum_product(*cols: str) -> Column:
    prod = F.col(cols[0])
    for c in cols[1:]:
        prod = prod * F.col(c)
    return F.sum(prod).cast("bigint")


def assignee_cpc_counts(assignee: DataFrame, cpc: DataFrame, name: str | None = None) -> DataFrame:
    """Joined assignee x CPC rows per CPC group, largest first.

    With ``name``, only owner rows whose organisation contains it
    (case-sensitive, no word boundary) take part; without it, every owner
    row does, NULL names included.  Patents without an owner row are absent.
    """
    owners = assignee if name is None else assignee.where(_org_contains(name))
    n_a = row_counts(owners.select("patent_id"), ["patent_id"], "n_a")
    counts = (
        cpc.select("patent_id", "cpc_group")
        .join(n_a, "patent_id")
        .groupBy("cpc_group")
        .agg(F.sum("n_a").cast("bigint").alias("count"))
    )
    return counts.orderBy(F.desc("count"), F.asc_nulls_first("cpc_group"))


def assignee_patents_before(
    assignee: DataFrame, patent: DataFrame, name: str, cutoff: int, columns: Sequence[str] | None = None
) -> DataFrame:
    """A company's owner x patent rows granted before ``cutoff``, newest first.

    Output has ``patent_id`` once, the other assignee columns, then the other
    patent columns (or just ``columns``).  Rows whose date cannot be read
    are dropped; identical rows are all kept.  Sorted by the date text,
    descending, with the remaining columns as tie-breakers.
    """
    dated = patent.where(grant_year("patent_date") < cutoff)
    joined = assignee.where(_org_contains(name)).join(dated, "patent_id")
    if columns is not None:
        joined = joined.select(*columns)
    rest = [F.asc_nulls_first(c) for c in joined.columns if c != "patent_date"]
    return joined.orderBy(F.desc("patent_date"), *rest)


def assignee_patents_by_year(assignee: DataFrame, patent: DataFrame, name: str, cutoff: int) -> DataFrame:
    """Rows of :func:`assignee_patents_before` nested per grant year, newest year first.

    ``grouped_data`` holds every kept row of the year (patent_id, organisation,
    date), ordered by date descending, then id, then organisation; ``count``
    is their number.  One year's array holds all of its rows, so this suits
    one company; use the flat form for very large portfolios.
    """
    rows = (
        assignee.where(_org_contains(name))
        .select("patent_id", ORG)
        .join(patent.select("patent_id", "patent_date"), "patent_id")
        .withColumn("year", grant_year("patent_date"))
        .where(F.col("year") < cutoff)
    )

    def order(left: Column, right: Column) -> Column:
        out = F.lit(0)
        for field, desc in ((ORG, False), ("patent_id", False), ("patent_date", True)):
            lo, hi = (right[field], left[field]) if desc else (left[field], right[field])
            out = F.when(lo < hi, -1).when(lo > hi, 1).otherwise(out)
        return out

    nested = rows.groupBy("year").agg(
        F.array_sort(F.collect_list(F.struct("patent_id", ORG, "patent_date")), order).alias("grouped_data"),
        F.count(F.lit(1)).alias("count"),
    )
    return nested.orderBy(F.desc("year"))


def competitor_counts(
    assignee: DataFrame,
    cpc: DataFrame,
    patent: DataFrame,
    names: Sequence[str],
    cpc_group: str,
    match: str = "exact",
) -> DataFrame:
    """Joined assignee x CPC x patent rows per named company in one CPC group.

    Every distinct name gets a row, 0 when it has none, in the given order.
    ``match='exact'`` compares the organisation with the name exactly, so
    ``Veyralux Systems Inc.`` adds nothing to ``Veyralux``; ``'contains'``
    credits every name the organisation contains.
    """
    n_a = _owner_matches(assignee, names, match)
    n_c = row_counts(cpc.where(F.col("cpc_group") == cpc_group).select("patent_id"), ["patent_id"], "n_c")
    owned = n_a.join(n_c, "patent_id")
    counts = (
        owned.join(_patent_counts(_only(patent, owned)), "patent_id")
        .groupBy("assignee")
        .agg(_sum_product("n_a", "n_c", "n_p").alias("count"))
    )
    table = _names_table(assignee, names)
    return (
        table.join(counts, "assignee", "left")
        .select("idx", "assignee", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
        .orderBy("idx")
        .drop("idx")
    )


def competitor_counts_by_year(
    assignee: DataFrame,
    cpc: DataFrame,
    patent: DataFrame,
    names: Sequence[str],
    cpc_group: str,
    match: str = "exact",
) -> DataFrame:
    """As :func:`competitor_counts`, per grant year; NULL year is a group.

    Only (name, year) pairs with rows appear.  Ordered by the given name
    order, then year ascending with NULL first.
    """
    n_a = _owner_matches(assignee, names, match)
    n_c = row_counts(cpc.where(F.col("cpc_group") == cpc_group).select("patent_id"), ["patent_id"], "n_c")
    owned = n_a.join(n_c, "patent_id")
    counts = (
        owned.join(_patent_counts(_only(patent, owned), by_year=True), "patent_id")
        .groupBy("assignee", "year")
        .agg(_sum_product("n_a", "n_c", "n_p").alias("count"))
    )
    table = _names_table(assignee, names).select("idx", "assignee")
    return (
        counts.join(table, "assignee")
        .orderBy("idx", F.asc_nulls_first("year"))
        .select("assignee", "year", "count")
    )


def competitor_cpc_counts(
    assignee: DataFrame, cpc: DataFrame, patent: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Joined rows per named company (exact name) and CPC group, NULL group included."""
    n_a = _owner_matches(assignee, names, "exact")
    n_c = row_counts(_only(cpc.select("patent_id", "cpc_group"), n_a), ["patent_id", "cpc_group"], "n_c")
    return (
        n_a.join(n_c, "patent_id")
        .join(_patent_counts(_only(patent, n_a)), "patent_id")
        .groupBy("assignee", "cpc_group")
        .agg(_sum_product("n_a", "n_c", "n_p").alias("count"))
        .orderBy("assignee", F.desc("count"), F.asc_nulls_first("cpc_group"))
    )


def competitor_totals(by_year: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per-name totals from :func:`competitor_counts_by_year` rows, 0 for names without rows.

    Equal to :func:`competitor_counts` (its counts are the sums over years),
    without running the joins a second time.
    """
    sums = by_year.groupBy("assignee").agg(F.sum("count").cast("bigint").alias("count"))
    return (
        _names_table(by_year, names)
        .join(sums, "assignee", "left")
        .select("idx", "assignee", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
        .orderBy("idx")
        .drop("idx")
    )


def competitor_report(
    totals: DataFrame | None, by_year: DataFrame, names: Sequence[str], labels: Sequence[str] | None = None
) -> DataFrame:
    """Numbered report lines comparing companies in one field.

    First one sentence per company with its total; then per company an
    empty line, a ``{label} Patents by Year:`` heading and ``{year}: {count}``
    lines (year ascending, a NULL year printed as ``unknown``), or a single
    empty line when the company has no rows.  Each company's year lines are
    gathered into one short array (one entry per grant year), and line
    numbers follow from a running sum of block sizes over the names, so no
    step needs a global row order.  ``totals=None`` derives the totals from
    ``by_year``.
    """
    table = _names_table(by_year, names, labels)
    n = len(dict.fromkeys(names))
    years = by_year.groupBy("assignee").agg(
        F.array_sort(F.collect_list(F.struct(F.col("year").isNotNull().alias("dated"), "year", "count"))).alias("years")
    )
    if totals is None:
        summed = F.aggregate(F.coalesce("years", F.array()), F.lit(0).cast("bigint"), lambda acc, y: acc + y["count"])
        totals = table.join(years, "assignee", "left").select("assignee", summed.alias("count"))
    year_lines = F.transform(
        "years",
        lambda y: F.format_string("%s: %d", F.coalesce(y["year"].cast("string"), F.lit("unknown")), y["count"]),
    )
    companies = (
        table.join(totals, "assignee")
        .join(years, "assignee", "left")
        .select(
            "idx",
            F.format_string("The number of patents of %s in this specified field is %d.", "label", "count").alias("sentence"),
            F.concat(
                F.array(F.lit(""), F.concat("label", F.lit(" Patents by Year:"))),
                F.when(F.size(F.coalesce("years", F.array())) > 0, year_lines).otherwise(F.array(F.lit(""))),
            ).alias("block"),
        )
    )
    # One row per company name: the running sum orders a handful of rows.
    before = F.sum(F.size("block")).over(Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, -1))
    companies = companies.withColumn("start", F.lit(n + 1) + F.coalesce(before, F.lit(0)))
    sentences = companies.select((F.col("idx") + 1).alias("line_no"), F.col("sentence").alias("line"))
    blocks = companies.select("start", F.posexplode("block").alias("pos", "line")).select(
        (F.col("start") + F.col("pos")).alias("line_no"), "line"
    )
    return sentences.unionByName(blocks).select(F.col("line_no").cast("int"), "line").orderBy("line_no")


def assignee_cpc_year_counts(assignee: DataFrame, cpc: DataFrame, patent: DataFrame, name: str) -> DataFrame:
    """A company's joined rows per CPC group and grant year (NULLs are groups).

    Ordered by year (NULL first), count descending, then group.
    """
    n_a = row_counts(assignee.where(_org_contains(name)).select("patent_id"), ["patent_id"], "n_a")
    n_c = row_counts(_only(cpc.select("patent_id", "cpc_group"), n_a), ["patent_id", "cpc_group"], "n_c")
    return (
        n_a.join(n_c, "patent_id")
        .join(_patent_counts(_only(patent, n_a), by_year=True), "patent_id")
        .groupBy("cpc_group", "year")
        .agg(_sum_product("n_a", "n_c", "n_p").alias("count"))
        .orderBy(F.asc_nulls_first("year"), F.desc("count"), F.asc_nulls_first("cpc_group"))
    )


def assignee_year_counts(assignee: DataFrame, patent: DataFrame) -> DataFrame:
    """Distinct patents per organisation and grant year (NULL year a group).

    Both sides are reduced to distinct (id, value) first, so the join yields
    each (organisation, year, patent) once and a plain count is the distinct
    count.  A patent with two dates counts in both years.
    """
    owners = by_patent(assignee.where(F.col(ORG).isNotNull()).select("patent_id", ORG)).distinct()
    years = by_patent(patent.select("patent_id", grant_year("patent_date").alias("year"))).distinct()
    return (
        owners.join(years, "patent_id")
        .groupBy(ORG, "year")
        .agg(F.count(F.lit(1)).alias("patents"))
        .orderBy(ORG, F.asc_nulls_first("year"))
    )


def assignee_name_variants(assignee: DataFrame, name: str) -> DataFrame:
    """Organisation names containing ``name`` ignoring case, other than ``name`` itself.

    Shows what exact matching misses: each variant with its number of owner
    rows and whether it also contains the name case-sensitively.
    """
    org = F.col(ORG)
    variants = assignee.where(org.isNotNull() & F.lower(org).contains(name.lower()) & (org != name))
    return (
        variants.groupBy(ORG)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("exact_substring", F.col(ORG).contains(name))
        .orderBy(F.desc("rows"), ORG)
    )


def competitor_field_share_by_year(
    assignee: DataFrame, cpc: DataFrame, patent: DataFrame, names: Sequence[str], group: str
) -> DataFrame:
    """Each named competitor's share of one CPC group's joined rows per grant year.

    ``total`` counts the year's owner x CPC x patent rows in the group, whoever
    the owner; ``count`` those whose owner is exactly the name, 0 if none.  A
    missing year is a year of its own.  In the order of ``names``, then year.
    """
    n_c = row_counts(cpc.where(F.col("cpc_group") == group).select("patent_id"), ["patent_id"], "n_c")
    n_a = row_counts(_only(assignee.select("patent_id", ORG), n_c), ["patent_id", ORG], "n_a")
    years = _only(patent.select("patent_id", grant_year("patent_date").alias("year")), n_c)
    rows = n_c.join(n_a, "patent_id").join(row_counts(years, ["patent_id", "year"], "n_p"), "patent_id")
    counts = rows.groupBy("year", ORG).agg(F.sum(F.col("n_a") * F.col("n_c") * F.col("n_p")).cast("bigint").alias("count"))
    listed = F.posexplode(F.array(*map(F.lit, dict.fromkeys(names)))).alias("_place", "assignee")
    totals = counts.groupBy("year").agg(F.sum("count").alias("total")).select("year", "total", listed)
    own = counts.withColumnRenamed("year", "_year")
    same = totals["year"].eqNullSafe(own["_year"]) & (totals["assignee"] == own[ORG])
    return (
        totals.join(own, same, "left")
        .withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
        .orderBy("_place", F.asc_nulls_first("year"))
        .select("assignee", "year", "count", "total", (F.col("count") / F.col("total")).alias("share"))
    )


def top_assignees_per_cpc_group(assignee: DataFrame, cpc: DataFrame, k: int = 5) -> DataFrame:
    """For each CPC group, the ``k`` organisations with the most joined rows."""
    from patentlens.operators.ranking import top_k_per_group

    n_a = row_counts(assignee.where(F.col(ORG).isNotNull()).select("patent_id", ORG), ["patent_id", ORG], "n_a")
    n_c = row_counts(cpc.where(F.col("cpc_group").isNotNull()).select("patent_id", "cpc_group"),
                     ["patent_id", "cpc_group"], "n_c")
    counts = n_a.join(n_c, "patent_id").groupBy("cpc_group", ORG).agg(_sum_product("n_a", "n_c").alias("count"))
    return top_k_per_group(counts, ["cpc_group"], [F.desc("count"), F.asc(ORG)], k, [ORG, "count"], "top_assignees")


# Owner kinds by assignee type code: 2 and 3 are companies, 4 and 5 individuals.
COMPANY_TYPES = (2, 3)
INDIVIDUAL_TYPES = (4, 5)


def assignee_type_cpc_profile(assignee: DataFrame, cpc: DataFrame) -> DataFrame:
    """Joined assignee x CPC rows per CPC group and owner kind.

    ``owner_kind`` is ``company`` or ``individual`` by the owner row's type
    code, ``other`` for any other or missing code.  Owner rows are counted
    per (patent, kind) before the join, so repeats multiply as counts.  NULL
    CPC groups are a group of their own.
    """
    t = F.col("assignee_type")
    kind = (
        F.when(t.isin(list(COMPANY_TYPES)), F.lit("company"))
        .when(t.isin(list(INDIVIDUAL_TYPES)), F.lit("individual"))
        .otherwise(F.lit("other"))
    )
    n_a = row_counts(assignee.select("patent_id", kind.alias("owner_kind")), ["patent_id", "owner_kind"], "n_a")
    return (
        cpc.select("patent_id", "cpc_group")
        .join(n_a, "patent_id")
        .groupBy("cpc_group", "owner_kind")
        .agg(F.sum("n_a").cast("bigint").alias("count"))
        .orderBy(F.asc_nulls_first("cpc_group"), "owner_kind")
    )
