"""A stored index that answers keyword searches without reading every description.

The index has two tables.  ``texts`` holds each distinct description once, dealt
into parts.  ``places`` says which pieces of three characters each text has (of
shorter texts, the text itself), sorted by piece, so a lookup reads little of it.

A text that holds a word has all the word's pieces.  A search looks up the
rarest of them, reads only the parts with texts that have them all, and tests
these texts as a search without an index would; so both give the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlens.functions.text import word_in_text
from patentlens.session import saved

PIECE = 3
# Texts that stay together in one part, and the most parts; a search lists the parts it reads.
TEXTS_PER_PART, MOST_PARTS = 10_000, 4_096
# Pieces looked up for each word.
PIECES_PER_WORD = 4

SCHEMAS = {
    "texts": "patent_id string, description_text string, copies long, text_no long, part int",
    "places": "piece string, part int, text_no long",
}


def build_text_index(detail: DataFrame, folder: str, texts_per_part: int = TEXTS_PER_PART) -> None:
    """Write the index of all descriptions as two tables below a new ``folder``."""
    spark = detail.sparkSession
    texts = detail.where("description_text IS NOT NULL").groupBy("patent_id", "description_text").agg(F.count(F.lit(1)).alias("copies"))
    # Each run of texts with numbers that follow each other goes to one part, so nothing has to count them first.
    numbered = texts.hint("rebalance", "patent_id").withColumn("text_no", F.monotonically_increasing_id())
    run = F.floor(F.col("text_no") / texts_per_part)
    numbered = numbered.withColumn("part", F.pmod(F.hash(run), F.lit(MOST_PARTS)))
    numbered.write.partitionBy("part").parquet(f"{folder}/texts")

    stored = spark.read.schema(SCHEMAS["texts"]).parquet(f"{folder}/texts")
    letters = stored.select("part", "text_no", "description_text", F.split("description_text", "").alias("letters"))
    pieces = F.col("letters")
    for i in range(1, PIECE):
        after = F.slice("letters", F.lit(i + 1), F.greatest(F.size("letters") - i, F.lit(0)))
        pieces = F.zip_with(pieces, after, lambda a, b: F.concat(a, b))
    whole = F.char_length("description_text") < PIECE
    found = F.when(whole, F.array("description_text")).otherwise(F.array_distinct(F.array_compact(pieces)))
    places = letters.select(F.explode(found).alias("piece"), "part", "text_no")
    places.repartition("piece").sortWithinPartitions("piece", "text_no").write.parquet(f"{folder}/places")


def word_pieces(word: str) -> list[str]:
    """Pieces that every text holding the word has; '_' and '%' in it match other characters."""
    literal = word.replace("_", "%").split("%")
    return sorted({part[i : i + PIECE] for part in literal for i in range(len(part) - PIECE + 1)})


def _is_one_of(pieces: Sequence[str]) -> Column:
    """Single tests: by them Parquet skips what lies between the pieces, which it doesn't for a long IN list."""
    test = F.lit(False)
    for piece in pieces:
        test = test | (F.col("piece") == piece)
    return test


def _texts_with(places: DataFrame, words: Sequence[str]) -> DataFrame | None:
    """``part, text_no`` of the texts that may hold all words; None if that may be any text."""
    pieces = {word: word_pieces(word) for word in words}
    # Counts are needed only to choose among more pieces than are looked up.
    counted = sorted({p for own in pieces.values() if len(own) > PIECES_PER_WORD for p in own})
    counts = {}
    if counted:
        rows = places.where(_is_one_of(counted)).groupBy("piece").count().collect()
        counts = {r.piece: r["count"] for r in rows}
    rarest = sorted({p for own in pieces.values() for p in sorted(own, key=lambda p: counts.get(p, 0))[:PIECES_PER_WORD]})
    found = None
    if rarest:
        having = places.where(_is_one_of(rarest)).groupBy("part", "text_no").agg(F.count(F.lit(1)).alias("n"))
        found = having.where(F.col("n") == len(rarest)).select("part", "text_no")
    for word in (word for word, own in pieces.items() if not own):
        longest = max(word.replace("_", "%").split("%"), key=len)
        if longest:
            having = places.where(F.col("piece").contains(longest)).select("part", "text_no").distinct()
            found = having if found is None else found.join(having, ["part", "text_no"])
    return found


def candidate_texts(spark: SparkSession, folder: str, words: Sequence[str]) -> DataFrame:
    """The stored texts that may hold all ``words``, read from their parts alone."""
    texts, places = (spark.read.schema(SCHEMAS[t]).parquet(f"{folder}/{t}") for t in SCHEMAS)
    found = _texts_with(places, words)
    if found is None:
        return texts
    # The places are looked up once, for the list of parts and for the texts read from them.
    found = saved(found)
    parts = [r.part for r in found.select("part").distinct().collect()]
    return texts.where(F.col("part").isin(parts)).join(found, ["part", "text_no"], "left_semi")


def search_text_index(spark: SparkSession, folder: str, searches: Sequence[tuple[str, str]], weight: float = 2.0) -> DataFrame:
    """``wordA, wordB, patent_id, weightedCount`` for each pair of words, in the order given.

    A patent's count is ``weight`` times its description rows that hold both words,
    case-sensitively; '_' stands for any one character and '%' for any run.
    """
    results = None
    for place, (a, b) in enumerate(searches):
        held = candidate_texts(spark, folder, [a, b]).where(word_in_text("description_text", F.lit(a)) & word_in_text("description_text", F.lit(b)))
        counted = held.groupBy("patent_id").agg((F.sum("copies") * F.lit(float(weight))).alias("weightedCount"))
        rows = counted.select(F.lit(place).alias("place"), F.lit(a).alias("wordA"), F.lit(b).alias("wordB"), "patent_id", "weightedCount")
        results = rows if results is None else results.unionByName(rows)
    if results is None:
        raise ValueError("give at least one pair of words")
    return results.orderBy("place", F.desc("weightedCount"), "patent_id").drop("place")
