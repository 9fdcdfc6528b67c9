"""Text analyses: word counts, keyword-pair counts and weighted keyword search.

Texts are government-interest abstracts and descriptions (joined to their
agency rows) or full-description records.  Tokens are space-separated words
with case and punctuation kept (see :mod:`patentlens.functions.text`); word
counts explode tokens and aggregate with map-side partial counts, so a very
common token never concentrates raw rows in one task.

Keyword pairs match by substring (see :mod:`patentlens.operators.keyword_match`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentlens.functions.text import STOP_WORDS, joined_text, space_tokens, word_in_text
from patentlens.operators.joins import TEXT_KEY, bounded_broadcast_parts, gov_interest_rows, row_counts, text_key
from patentlens.operators.keyword_match import (
    count_meetings,
    meetings_both,
    meetings_either,
    pair_words,
    word_hits,
)
from patentlens.plans.gov_interest import TEXT_FIELDS, patent_year_counts
from patentlens.plans.portfolio import ORG
from patentlens.session import saved
from patentlens.sources.keywords import pair_table

# ---------------------------------------------------------------- word counts


def token_counts(
    rows: DataFrame,
    text,
    group_cols: Sequence[str] = (),
    weight: str | None = None,
    stop_words: Sequence[str] | None = None,
    drop_empty: bool = False,
) -> DataFrame:
    """Occurrences per token (and group), each row counted ``weight`` times."""
    w = F.lit(1) if weight is None else F.col(weight)
    toks = rows.select(*group_cols, w.alias("_w"), F.explode(space_tokens(text)).alias("value"))
    if stop_words:
        toks = toks.where(~F.col("value").isin(list(stop_words)))
    if drop_empty:
        toks = toks.where(F.col("value") != "")
    return toks.groupBy(*group_cols, "value").agg(F.sum("_w").cast("bigint").alias("count"))


def _ranked(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("count"), F.asc("value"))


def gov_word_counts(
    gov: DataFrame, org: DataFrame, stop_words: Sequence[str] | None = None, code: str | None = None
) -> DataFrame:
    """Token occurrences over joined government-interest abstract + description.

    ``stop_words`` are dropped exactly (``The`` and the empty token stay);
    ``code`` keeps rows whose class field contains it.  Largest first.
    """
    g = gov if code is None else gov.where(F.col("rpc_num").contains(code))
    rows = gov_interest_rows(g.select("patent_id", *TEXT_FIELDS), org)
    return _ranked(token_counts(rows, joined_text(*TEXT_FIELDS), weight="weight", stop_words=stop_words))


def keyword_classes(lines: DataFrame) -> DataFrame:
    """Research classes that have a keyword list: distinct ``list_name`` as ``class``."""
    return lines.select(F.col("list_name").alias("class")).distinct()


def _class_rows(gov: DataFrame, org: DataFrame, lines: DataFrame) -> DataFrame:
    """Government-interest rows, weighted, once per class code their ``rpc_num`` contains (case-sensitive).

    The few distinct ``rpc_num`` values are tested against the class codes; what
    they match is a small table that goes to the rows, so no text is shuffled by
    class.
    """
    codes = gov.select("rpc_num").where(F.col("rpc_num").isNotNull()).distinct()
    matched = None
    for part in bounded_broadcast_parts(keyword_classes(lines), key="class"):
        found = codes.join(part, codes["rpc_num"].contains(part["class"]))
        matched = found if matched is None else matched.unionByName(found)
    rows = gov_interest_rows(gov.select("patent_id", "rpc_num", *TEXT_FIELDS), org)
    result = None
    for part in bounded_broadcast_parts(saved(matched), key="rpc_num"):
        found = rows.join(part, "rpc_num")
        result = found if result is None else result.unionByName(found)
    return result


def class_word_counts_all_classes(gov: DataFrame, org: DataFrame, lines: DataFrame) -> DataFrame:
    """Token occurrences within each research class that has a keyword list."""
    per_class = _class_rows(gov, org, lines)
    counts = token_counts(per_class, joined_text(*TEXT_FIELDS), ["class"], weight="weight")
    return counts.orderBy("class", F.desc("count"), "value")


def top_words_per_class(gov: DataFrame, org: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-stop, non-empty tokens of each keyword-list class."""
    from patentlens.operators.ranking import top_k_per_group

    per_class = _class_rows(gov, org, lines)
    counts = token_counts(
        per_class, joined_text(*TEXT_FIELDS), ["class"], weight="weight", stop_words=STOP_WORDS, drop_empty=True
    )
    return top_k_per_group(counts, ["class"], [F.desc("count"), F.asc("value")], k, ["value", "count"], "top_words")


def detail_word_counts(detail: DataFrame) -> DataFrame:
    """Token occurrences over every full-description row (repeats count)."""
    return _ranked(token_counts(detail, F.col("description_text")))


def detail_word_patent_frequency(detail: DataFrame) -> DataFrame:
    """Per token, the distinct patents whose description text uses it.

    Tokens are de-duplicated within a row, then (patent, token) pairs are
    made distinct with partial aggregation before the final count.
    """
    pairs = detail.select(
        "patent_id", F.explode(F.array_distinct(space_tokens("description_text"))).alias("value")
    ).distinct()
    return pairs.groupBy("value").agg(F.count(F.lit(1)).alias("patents")).orderBy(F.desc("patents"), "value")


def approx_top_words(detail: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent description tokens with their counts, in one pass.

    One scan tokenises the text and counts with map-side partial
    aggregation; the final top-``k`` is taken per partition and merged, so
    no global sort of the vocabulary happens.  The counts are exact, which
    is within any error allowance for the approximate report.
    """
    counts = token_counts(detail, F.col("description_text"))
    return counts.orderBy(F.desc("count"), F.asc("value")).limit(k)


# ---------------------------------------------------------- keyword pairs


def keyword_pair_counts(
    texts: DataFrame,
    text_cols: Sequence[str],
    pairs: DataFrame,
    weigh: Callable[[DataFrame], DataFrame],
    mode: str = "both",
    literal: bool = False,
    by: Sequence[str] = (),
    only_ids: DataFrame | None = None,
    many_words: bool = False,
) -> DataFrame:
    """Meeting (line, row) pairs per keyword pair.

    ``texts`` has ``patent_id``, the text columns and any columns ``weigh``
    needs.  ``weigh`` receives the meetings (a pair, ``patent_id``, text hashes
    and those columns, no text) and returns those that count with a ``weight`` --
    how many joined rows each text row stands for -- and any grouping columns
    ``by``.  Text is never copied per agency, watch-list entry or year.

    ``pairs`` has ``wordA, wordB, n_lines`` and optionally ``list_name``.
    ``mode='both'``: each word must match one of the text columns; ``'either'``:
    at least one.  ``only_ids`` (distinct patent ids) restricts matching to
    those patents.  ``many_words``: see :func:`word_hits`.
    """
    if mode not in ("both", "either"):
        raise ValueError("mode must be 'both' or 'either'")
    others = [c for c in texts.columns if c not in (*text_cols, "patent_id")]
    keys = [*TEXT_KEY, *others]
    keyed = texts.select("patent_id", *text_key(*text_cols), *text_cols, *others)
    if only_ids is not None:
        keyed = keyed.join(only_ids, "patent_id", "left_semi")
    hits = word_hits(keyed, keys, pair_words(pairs), text_cols, literal, many_words)
    meetings = (meetings_both if mode == "both" else meetings_either)(hits, pairs, keys)
    return count_meetings(weigh(meetings), [*by, *(c for c in pairs.columns if c != "n_lines")])


def _list_lines(lines: DataFrame, list_name: str | None) -> DataFrame:
    return lines if list_name is None else lines.where(F.col("list_name") == list_name)


def _gov_texts(gov: DataFrame, code: str | None = None, *extra: str) -> DataFrame:
    g = gov if code is None else gov.where(F.col("rpc_num").contains(code))
    return g.select("patent_id", *TEXT_FIELDS, *extra)


def _by_agency(org: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Weigh government-interest rows by their patent's agency rows (none: dropped)."""
    n_org = row_counts(org.select("patent_id"), ["patent_id"], "weight")
    return lambda meetings: meetings.join(n_org, "patent_id")


def pair_counts_all(
    gov: DataFrame,
    org: DataFrame,
    lines: DataFrame,
    list_name: str | None = "R01A01",
    code: str | None = None,
    literal: bool = False,
) -> DataFrame:
    """Both-word pair counts over government-interest abstract/description.

    ``list_name`` selects one keyword list (``None``: every line of
    ``lines``, pairs of all lists pooled); ``code`` restricts the rows to a
    class.  Repeated lines multiply counts; unmatched pairs are absent.
    """
    pairs = pair_table(_list_lines(lines, list_name))
    counts = keyword_pair_counts(_gov_texts(gov, code), TEXT_FIELDS, pairs, _by_agency(org), "both", literal)
    return counts.orderBy(F.desc("count"), "wordA", "wordB")


def pair_counts_all_lists(gov: DataFrame, org: DataFrame, lines: DataFrame, literal: bool = False) -> DataFrame:
    """Both-word pair counts for every keyword list at once, keyed by list."""
    pairs = pair_table(lines, by_list=True)
    counts = keyword_pair_counts(_gov_texts(gov), TEXT_FIELDS, pairs, _by_agency(org), "both", literal, many_words=True)
    return counts.select("list_name", "wordA", "wordB", "count").orderBy("list_name", F.desc("count"), "wordA", "wordB")


def class_pair_counts_all_classes(gov: DataFrame, org: DataFrame, lines: DataFrame) -> DataFrame:
    """For every keyword list, both-word pair counts within the rows of its own class."""
    pairs = pair_table(lines, by_list=True)
    by_agency = _by_agency(org)

    def weigh(meetings: DataFrame) -> DataFrame:
        return by_agency(meetings.where(F.col("rpc_num").contains(F.col("list_name"))))

    texts = _gov_texts(gov, None, "rpc_num")
    counts = keyword_pair_counts(texts, TEXT_FIELDS, pairs, weigh, "both", many_words=True)
    return counts.select("list_name", "wordA", "wordB", "count").orderBy("list_name", F.desc("count"), "wordA", "wordB")


def pair_counts_by_year(
    gov: DataFrame, org: DataFrame, patent: DataFrame, lines: DataFrame, list_name: str = "R01A01"
) -> DataFrame:
    """Both-word pair counts per grant year of the joined distinct patent rows."""
    pairs = pair_table(_list_lines(lines, list_name))
    years = patent_year_counts(patent)
    by_agency = _by_agency(org)

    def weigh(meetings: DataFrame) -> DataFrame:
        return by_agency(meetings).join(years, "patent_id").withColumn("weight", F.col("weight") * F.col("n_p"))

    counts = keyword_pair_counts(_gov_texts(gov), TEXT_FIELDS, pairs, weigh, "both", by=["year"])
    return counts.select("year", "wordA", "wordB", "count").orderBy(
        F.asc_nulls_first("year"), F.desc("count"), "wordA", "wordB"
    )


def _detail_texts(
    detail: DataFrame, ids: DataFrame | None
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame], DataFrame | None]:
    """Description texts, their weighing, and the listed ids to restrict them to.

    Each description row counts once, or as many times as its id is listed.
    """
    texts = detail.select("patent_id", "description_text")
    if ids is None:
        return texts, lambda meetings: meetings.withColumn("weight", F.lit(1)), None
    listed = row_counts(ids.select("patent_id"), ["patent_id"], "weight")
    return texts, lambda meetings: meetings.join(listed, "patent_id"), listed.select("patent_id")


def pair_counts_any(
    detail: DataFrame,
    lines: DataFrame,
    list_name: str | None = "R01A02",
    ids: DataFrame | None = None,
    literal: bool = False,
) -> DataFrame:
    """Either-word pair counts over description texts, largest first.

    A NULL ``wordB`` is a pair value of its own; an empty word matches every
    non-NULL text.  With ``ids`` (a watch list), rows are restricted to
    listed patents and an id listed n times counts n times.
    """
    pairs = pair_table(_list_lines(lines, list_name))
    texts, weigh, listed = _detail_texts(detail, ids)
    counts = keyword_pair_counts(texts, ["description_text"], pairs, weigh, "either", literal, only_ids=listed)
    return counts.orderBy(F.desc("count"), F.asc_nulls_first("wordA"), F.asc_nulls_first("wordB"))


def pair_patent_ids(
    detail: DataFrame,
    ids: DataFrame,
    lines: DataFrame,
    list_name: str | None = "R01A02",
    matched_only: bool = False,
) -> DataFrame:
    """Watch-listed patent ids that go with the either-word pair counts.

    By default: every distinct listed id that has a description row, provided
    at least one pair matched any row (otherwise none) -- the id list the
    original counting job reported.  ``matched_only``: the ids whose own
    descriptions match some pair.  The existence test is an uncorrelated
    ``EXISTS``, not a product of ids and matches.
    """
    pairs = pair_table(_list_lines(lines, list_name))
    texts, _, listed = _detail_texts(detail, ids)
    keyed = texts.select("patent_id", *text_key("description_text"), "description_text")
    hits = word_hits(keyed.join(listed, "patent_id", "left_semi"), TEXT_KEY, pair_words(pairs), ["description_text"])
    meetings = meetings_either(hits, pairs, TEXT_KEY)
    if matched_only:
        return meetings.select("patent_id").distinct()
    return described_ids(detail, ids).where(meetings.exists())


def described_ids(detail: DataFrame, ids: DataFrame) -> DataFrame:
    """Distinct watch-listed patent ids that have a description row."""
    return detail.select("patent_id").join(ids.select("patent_id"), "patent_id", "left_semi").distinct()


def keyword_pair_lift(gov: DataFrame, org: DataFrame, lines: DataFrame, list_name: str = "R01A01") -> DataFrame:
    """Both-word rows per keyword pair against those expected if the words were independent.

    Rows are government-interest x agency rows.  ``expected`` is ``rows_a *
    rows_b / N`` for N rows in all and ``lift`` is ``rows_both / expected``, so
    pairs of two common words do not lead for that reason alone.  Repeated lines
    change nothing; lines without a comma and pairs that never meet are left out.
    """
    pairs = pair_table(_list_lines(lines, list_name)).where("wordB IS NOT NULL").withColumn("n_lines", F.lit(1))
    texts = gov.select("patent_id", *text_key(*TEXT_FIELDS), *TEXT_FIELDS)
    hits = saved(_by_agency(org)(word_hits(texts, TEXT_KEY, pair_words(pairs), TEXT_FIELDS)))
    of_word = hits.groupBy("word").agg(F.sum(F.col("n_rows") * F.col("weight")).alias("rows"))
    met = _by_agency(org)(meetings_both(hits, pairs, TEXT_KEY))
    both = count_meetings(met, ["wordA", "wordB"]).withColumnRenamed("count", "rows_both")
    total = gov_interest_rows(gov.select("patent_id"), org).agg(F.sum("weight").alias("rows")).scalar()
    expected = F.col("rows_a") * F.col("rows_b") / total
    return (
        both.join(of_word.toDF("wordA", "rows_a"), "wordA")
        .join(of_word.toDF("wordB", "rows_b"), "wordB")
        .select("wordA", "wordB", "rows_a", "rows_b", "rows_both", expected.alias("expected"))
        .withColumn("lift", F.col("rows_both") / F.col("expected"))
        .orderBy(F.desc("lift"), "wordA", "wordB")
    )


# --------------------------------------------------------- weighted search


def weighted_search(
    detail: DataFrame,
    word_a: str = "cache",
    weight_a: float = 2.0,
    word_b: str = "coherency",
    weight_b: float = 1.0,
    mode: str = "all",
    scoring: str = "first",
) -> DataFrame:
    """Rank patents by summed keyword weights over their description rows.

    ``mode='all'`` keeps rows where both words match, ``'any'`` rows where
    either does.  ``scoring='first'`` gives a row the weight of the first
    word it holds; ``'additive'`` the sum of the weights of the words it
    holds.  Words match by case-sensitive substring with '_' and '%' as
    wildcards.  Ordered by score descending, then patent id.
    """
    text = F.col("description_text")
    ma, mb = word_in_text(text, F.lit(word_a)), word_in_text(text, F.lit(word_b))
    if mode not in ("all", "any") or scoring not in ("first", "additive"):
        raise ValueError("mode is 'all' or 'any'; scoring is 'first' or 'additive'")
    keep = (ma & mb) if mode == "all" else (ma | mb)
    if scoring == "first":
        score = F.when(ma, F.lit(float(weight_a))).otherwise(F.lit(float(weight_b)))
    else:
        score = F.when(ma, F.lit(float(weight_a))).otherwise(F.lit(0.0)) + F.when(mb, F.lit(float(weight_b))).otherwise(F.lit(0.0))
    return (
        detail.where(keep)
        .groupBy("patent_id")
        .agg(F.sum(score).cast("double").alias("weightedCount"))
        .orderBy(F.desc("weightedCount"), "patent_id")
    )


def weighted_search_by_assignee(
    detail: DataFrame,
    assignee: DataFrame,
    word_a: str = "cache",
    weight_a: float = 2.0,
    word_b: str = "coherency",
) -> DataFrame:
    """Both-word search scores (``weight_a`` per matching row) rolled up to organisations.

    Matching rows are counted per patent and owner rows per (patent,
    organisation) before the join, so the join carries counts, not rows.
    """
    text = F.col("description_text")
    kept = detail.where(word_in_text(text, F.lit(word_a)) & word_in_text(text, F.lit(word_b)))
    n_k = row_counts(kept.select("patent_id"), ["patent_id"], "n_k")
    owners = assignee.where(F.col(ORG).isNotNull()).select("patent_id", ORG).join(n_k.select("patent_id"), "patent_id", "left_semi")
    n_a = row_counts(owners, ["patent_id", ORG], "n_a")
    return (
        n_k.join(n_a, "patent_id")
        .groupBy(ORG)
        .agg(
            F.sum(F.col("n_k") * F.col("n_a") * F.lit(float(weight_a))).cast("double").alias("weightedCount"),
            F.count(F.lit(1)).alias("patents"),
        )
        .orderBy(F.desc("weightedCount"), ORG)
    )


# ------------------------------------------------------------ by agency / year


def agency_top_words(gov: DataFrame, org: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-stop, non-empty tokens of each funding agency's records.

    A record counts once per agency row naming that agency for its patent
    (joined rows, repeats multiply).  Tokens are counted per record first
    and the small per-(patent, token) counts are joined with per-(patent,
    agency) multiplicities, so text is never copied per agency.
    """
    from patentlens.operators.ranking import top_k_per_group

    tokens = gov.select("patent_id", F.explode(space_tokens(joined_text(*TEXT_FIELDS))).alias("value"))
    tokens = tokens.where((F.col("value") != "") & ~F.col("value").isin(list(STOP_WORDS)))
    per_patent = tokens.groupBy("patent_id", "value").agg(F.count(F.lit(1)).alias("n_t"))
    agencies = row_counts(org.select("patent_id", "fedagency_name"), ["patent_id", "fedagency_name"], "n_o")
    counts = per_patent.join(agencies, "patent_id").groupBy("fedagency_name", "value").agg(
        F.sum(F.col("n_t") * F.col("n_o")).cast("bigint").alias("count")
    )
    return top_k_per_group(counts, ["fedagency_name"], [F.desc("count"), F.asc("value")], k, ["value", "count"], "top_words")


def detail_pair_counts_by_year(
    detail: DataFrame, patent: DataFrame, lines: DataFrame, list_name: str = "R01A02"
) -> DataFrame:
    """Either-word keyword-pair counts over full descriptions per grant year.

    Each description row counts once per whole-row-distinct patent row of
    its patent dated that year (NULL year a group of its own), so a theme's
    spread over time can be followed in the full texts.
    """
    pairs = pair_table(_list_lines(lines, list_name))
    years = patent_year_counts(patent)

    def weigh(keys: DataFrame) -> DataFrame:
        return keys.join(years, "patent_id").select(*keys.columns, "year", F.col("n_p").alias("weight"))

    counts = keyword_pair_counts(
        detail.select("patent_id", "description_text"), ["description_text"], pairs, weigh, "either", by=["year"]
    )
    return counts.select("year", "wordA", "wordB", "count").orderBy(
        F.asc_nulls_first("year"), F.desc("count"), F.asc_nulls_first("wordA"), F.asc_nulls_first("wordB")
    )
