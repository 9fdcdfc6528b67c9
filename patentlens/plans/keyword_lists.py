"""Keyword-pair lists drafted from the texts of each research class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentlens.functions.text import STOP_WORDS, joined_text
from patentlens.operators.ranking import top_k_per_group
from patentlens.plans.gov_interest import TEXT_FIELDS
from patentlens.session import saved

# Characters that a keyword list cannot hold or that the pair jobs read as wildcards.
NOT_IN_LISTS = r"[,\n\r\uFEFF%_\\]"


def typical_pairs(gov: DataFrame, keywords: int = 10) -> DataFrame:
    """``class, wordA, wordB, patents``: pairs of a class's typical words that its patents use together.

    A class's keywords are the ``keywords`` words with the largest lead: the share
    of its patents that use the word minus that share among all others.  With k of
    a class's c patents and d of all n using a word, the lead is
    ``(k*n - d*c) / (c*(n-c))``; only its numerator differs within a class, so
    whole numbers rank the words exactly.  Equal leads go to the first word.
    """
    parts = F.array_distinct(F.split(joined_text(*TEXT_FIELDS), " "))
    words = gov.select("patent_id", F.explode(parts).alias("word")).where(~F.col("word").isin("", *STOP_WORDS))
    words = saved(words.where(~F.col("word").rlike(NOT_IN_LISTS)).distinct())
    classes = gov.select("patent_id", F.explode(F.split("rpc_num", " ")).alias("class")).where("class != ''")
    classes = saved(classes.distinct())
    n = gov.select(F.count_distinct("patent_id")).scalar()

    used = words.join(classes, "patent_id")
    counts = (
        used.groupBy("class", "word").agg(F.count(F.lit(1)).alias("k"))
        .join(words.groupBy("word").agg(F.count(F.lit(1)).alias("d")), "word")
        .join(classes.groupBy("class").agg(F.count(F.lit(1)).alias("c")), "class")
    )
    lead = F.when(F.col("c") == n, F.col("k")).otherwise(F.col("k") * n - F.col("d") * F.col("c"))
    best = top_k_per_group(counts, ["class"], [lead.desc(), F.asc("word")], keywords, ["word"], "best")
    typical = best.select("class", F.explode("best.word").alias("word"))

    together = used.join(typical, ["class", "word"]).groupBy("class", "patent_id").agg(F.sort_array(F.collect_set("word")).alias("w"))
    pairs = F.transform("w", lambda a, i: F.transform(F.slice("w", i + 2, keywords), lambda b: F.struct(a.alias("wordA"), b.alias("wordB"))))
    return (
        together.select("class", F.inline(F.flatten(pairs)))
        .groupBy("class", "wordA", "wordB")
        .agg(F.count(F.lit(1)).alias("patents"))
        .orderBy("class", F.desc("patents"), "wordA", "wordB")
    )
