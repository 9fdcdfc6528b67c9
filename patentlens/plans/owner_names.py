"""Spelling variants of organisation names, brought together under one name.

Two names are alike when few single-character edits turn one into the other,
at most a tenth of the longer one's characters, whatever their case and spaces.
Names are not compared with all others: each edit changes at most two pairs of
neighbouring characters, so alike names share one of their rarest pairs, and only
names that do are compared.  Common endings such as "limited" or "corporation"
are made of common pairs and bring no names together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentlens.operators.joins import join_spread
from patentlens.plans.portfolio import ORG
from patentlens.session import saved

# Characters of the longer name for each edit allowed.
CHARS_PER_EDIT = 10


def name_form(name: Column | str) -> Column:
    """The name in lower case, with single spaces and none at its ends."""
    return F.trim(F.regexp_replace(F.lower(name), r"[ \t-\r]+", " "))


def _rare_pairs(forms: DataFrame) -> DataFrame:
    """``form, size, edits, pair``: as many of a form's rarest character pairs as edits can change, and one more.

    ``edits`` is what the longest name that can be alike allows.  A pair that a
    form has several times is told apart by its number.
    """
    size = F.char_length("form")
    edits = F.floor(F.floor(size * CHARS_PER_EDIT / (CHARS_PER_EDIT - 1)) / CHARS_PER_EDIT).cast("int")
    sized = forms.select("form", size.alias("size"), edits.alias("edits")).where("edits > 0")
    letters = sized.select("*", F.split("form", "").alias("letters"))
    after = F.slice("letters", F.lit(2), F.col("size") - 1)
    listed = F.array_sort(F.array_compact(F.zip_with("letters", after, lambda a, b: F.concat(a, b))))
    pairs = letters.select("form", "size", "edits", F.posexplode(listed).alias("at", "text"))
    again = F.col("at") - F.min("at").over(Window.partitionBy("form", "text"))
    pairs = saved(pairs.select("form", "size", "edits", F.struct("text", again.alias("again")).alias("pair")))
    common = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("forms"))
    ranked = join_spread(pairs, common, "pair", "form").groupBy("form", "size", "edits")
    rarest = ranked.agg(F.sort_array(F.collect_list(F.struct("forms", "pair"))).alias("pairs"))
    return rarest.select("form", "size", "edits", F.explode(F.slice("pairs", F.lit(1), 2 * F.col("edits") + 1)).alias("p")).select(
        "form", "size", "edits", "p.pair"
    )


def alike_forms(forms: DataFrame) -> DataFrame:
    """``form, other``: every two different forms within the allowed edits, once in each direction."""
    keys = saved(_rare_pairs(forms))
    one, other = keys.alias("one"), keys.alias("other")
    longer = F.greatest("one.size", "other.size")
    allowed = F.floor(longer / CHARS_PER_EDIT).cast("int")
    near = (F.col("one.form") < F.col("other.form")) & (F.abs(F.col("one.size") - F.col("other.size")) <= allowed)
    met = one.join(other, (F.col("one.pair") == F.col("other.pair")) & near).select(
        F.col("one.form").alias("form"), F.col("other.form").alias("other"), allowed.alias("allowed")
    )
    close = met.distinct().where(F.levenshtein("form", "other") <= F.col("allowed")).select("form", "other")
    return close.unionByName(close.select(F.col("other").alias("form"), F.col("form").alias("other")))


def main_owner_names(assignee: DataFrame) -> DataFrame:
    """Every organisation name with its patents, main name and the patents of all names that share it.

    A name leads to the one with most patents among itself and those alike (of
    equal ones the first), that one on to its own, until a name leads to itself.
    """
    owned = saved(assignee.where(F.col(ORG).isNotNull()).select("patent_id", F.col(ORG).alias("name")).distinct())
    names = saved(owned.groupBy("name").agg(F.count(F.lit(1)).alias("patents")).withColumn("form", name_form("name")))
    # Names of one form lead to the same name, so forms stand for them.
    best = names.groupBy("form").agg(F.min(F.struct((-F.col("patents")).alias("rank"), "name", "form")).alias("best"))
    nearby = alike_forms(best.select("form")).join(best.select(F.col("form").alias("other"), "best"), "other").select("form", "best")
    leads = best.unionByName(nearby).groupBy("form").agg(F.min("best").alias("to"))
    leads = saved(leads.select("form", F.col("to.form").alias("to"), F.col("to.name").alias("main_name")))
    while True:
        # Each round doubles the way gone.
        onward = leads.select(F.col("form").alias("to"), F.col("to").alias("next"), F.col("main_name").alias("next_name"))
        gone = saved(join_spread(leads, onward, "to", "form"))
        leads = gone.select("form", F.col("next").alias("to"), F.col("next_name").alias("main_name"))
        if gone.where("to <> next").isEmpty():
            break
    named = saved(join_spread(names, leads.select("form", "main_name"), "form", "name"))
    together = (
        join_spread(owned, named.select("name", "main_name"), "name", "patent_id")
        .select("main_name", "patent_id")
        .distinct()
        .groupBy("main_name")
        .agg(F.count(F.lit(1)).alias("group_patents"))
    )
    return join_spread(named, together, "main_name", "name").select(F.col("name").alias(ORG), "patents", "main_name", "group_patents")
