"""What full descriptions are about: similar patents, new terms, classes and topics.

Tokens are space-separated words with case and punctuation kept (see
:mod:`patentlens.functions.text`), without empty ones.  Each patent counts once
for a word, however many rows or copies its text arrives in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentlens.functions.dates import grant_year
from patentlens.functions.text import STOP_WORDS, space_tokens
from patentlens.operators.joins import TEXT_KEY, text_key
from patentlens.operators.keyword_match import meetings_both, pair_words, word_hits
from patentlens.session import saved
from patentlens.sources.keywords import pair_table


# Characters of text per task where a task holds every patent's distinct words at once.
TASK_CHARACTERS = 8_000_000


def _words(stop_words: Sequence[str] = ()) -> Column:
    """Tokens of a description without empty and stop words."""
    return F.filter(space_tokens("description_text"), lambda w: ~w.isin("", *stop_words))


def term_counts(detail: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """``patent_id, value, times``: how often each patent's distinct texts use each word."""
    texts = detail.where("description_text IS NOT NULL").select("patent_id", "description_text").distinct()
    words = texts.select("patent_id", F.explode(_words(stop_words)).alias("value"))
    return words.groupBy("patent_id", "value").agg(F.count(F.lit(1)).alias("times"))


def similar_to_listed(detail: DataFrame, listed: DataFrame) -> DataFrame:
    """Patents that are not ``listed``, by how similar their text is to that of the listed ones.

    A word weighs the more, the fewer patents use it.  The weights of all listed
    patents add up to one profile; ``similarity`` is the cosine between a
    patent's weights and it, so no patent is compared with another one.
    ``listed`` has ``patent_id``, repeats and unknown ids included.
    """
    counts = saved(term_counts(detail))
    listed = listed.select("patent_id").distinct()
    patents = counts.select(F.count_distinct("patent_id")).scalar()
    weight = F.log(patents / F.count(F.lit(1))).alias("weight")
    in_list = F.sum(F.when(F.col("listed"), F.col("times"))).alias("times_listed")
    terms = saved(
        counts.join(listed.withColumn("listed", F.lit(True)), "patent_id", "left")
        .groupBy("value")
        .agg(weight, in_list)
        .select("value", "weight", (F.coalesce("times_listed", F.lit(0)) * F.col("weight")).alias("profile"))
    )
    profile = terms.agg(F.sum(F.col("profile") * F.col("profile"))).scalar()
    own = F.col("times") * F.col("weight")
    sums = (
        counts.join(listed, "patent_id", "left_anti")
        .join(terms, "value")
        .groupBy("patent_id")
        .agg(F.sum(own * F.col("profile")).alias("product"), F.sum(own * own).alias("squares"))
    )
    cosine = F.least(F.lit(1.0), F.col("product") / F.sqrt(F.col("squares") * profile))
    return (
        sums.select("patent_id", F.when(F.col("squares") * profile > 0, cosine).otherwise(F.lit(0.0)).alias("similarity"))
        .orderBy(F.desc("similarity"), "patent_id")
    )


def emerging_terms(detail: DataFrame, patent: DataFrame, split: int = 2015) -> DataFrame:
    """Words by how much more patents granted from ``split`` on use them than earlier ones.

    ``growth`` compares a word's share of the new patents with its share of the
    old ones; it is NULL, and comes first, for words that no old patent uses.
    A patent with grant rows on both sides counts on both.
    """
    described = detail.where(F.rtrim("description_text") != "").select("patent_id", "description_text")
    # Both tables are dealt out by patent into as many parts as the text needs: a
    # patent's words meet in one task, whose memory does not grow with the input.
    characters = described.agg(F.sum(F.length("description_text"))).first()[0] or 0
    parts = max(int(detail.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-characters // TASK_CHARACTERS))
    year = grant_year("patent_date")
    ages = (
        patent.select("patent_id", (year < split).alias("old"), (year >= split).alias("new"))
        .repartition(parts, "patent_id")
        .groupBy("patent_id")
        .agg(F.bool_or("old").alias("old"), F.bool_or("new").alias("new"))
        .where("old OR new")
    )
    words = F.explode(F.array_distinct(_words())).alias("value")
    used = described.repartition(parts, "patent_id").join(ages, "patent_id").select("patent_id", "old", "new", words).distinct()
    counts = used.groupBy("value").agg(F.count_if("old").alias("old_patents"), F.count_if("new").alias("new_patents"))
    total = ages.join(described, "patent_id", "left_semi").agg(F.struct(F.count_if("old").alias("old"), F.count_if("new").alias("new"))).scalar()
    new_share, old_share = F.col("new_patents") / total["new"], F.col("old_patents") / total["old"]
    return (
        counts.where("new_patents > 0")
        .withColumn("growth", F.when(F.col("old_patents") > 0, new_share / old_share))
        .orderBy(F.desc_nulls_first("growth"), "value")
    )


def suggested_classes(detail: DataFrame, lines: DataFrame) -> DataFrame:
    """For each patent the research class whose keyword pairs its description holds most fully.

    A pair is held when one text holds both words.  ``score`` is the share of the
    class's distinct pairs held; of equal shares the first class wins.
    """
    pairs = pair_table(lines, by_list=True).where("wordB IS NOT NULL")
    sizes = pairs.groupBy("list_name").agg(F.count(F.lit(1)).alias("pairs"))
    texts = detail.select("patent_id", *text_key("description_text"), "description_text")
    hits = word_hits(texts, TEXT_KEY, pair_words(pairs), ["description_text"], many_words=True)
    # A text can hold most pairs of all lists, so each is a number here, not two words, until repeats are gone.
    numbered = pairs.withColumn("pair", F.row_number().over(Window.partitionBy("list_name").orderBy("wordA", "wordB")))
    held = meetings_both(hits, numbered, TEXT_KEY).select("patent_id", "list_name", "pair").distinct()
    shares = held.groupBy("patent_id", "list_name").agg(F.count(F.lit(1)).alias("pairs_held")).join(sizes, "list_name")
    score = F.col("pairs_held") / F.col("pairs")
    best = F.min(F.struct((-score).alias("rank"), F.col("list_name").alias("class"), "pairs_held", score.alias("score")))
    return shares.groupBy("patent_id").agg(best.alias("best")).select("patent_id", "best.class", "best.pairs_held", "best.score")
