"""A text corpus prepared for training, in five stages.

1.  Toxic documents go.
2.  Of equal texts the document with the smallest id stays.
3.  Of near-duplicates the document with the smallest id stays.
4.  Documents that contain an item of a benchmark go.
5.  What is left is encoded as token ids.

Every stage takes ``(spark, docs, sf_dir)``: the documents its predecessor kept,
and the folder whose ``labels`` and ``benchmark`` tables it may need.  All but
the last return the columns of the documents.  Each stage handles NULL in any
column, empty texts, repeated rows and empty tables as its operator states, and
extra columns pass through the filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patentlens.llm import byte_bpe, decontamination, exact_dedup, simhash_dedup, toxicity
from patentlens.llm.common import read
from patentlens.llm.queries import tokenizer_path
from patentlens.session import new_work_dir, saved


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labels does not call toxic."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read(spark, sf_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set of near-duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, token_ids, bytes``: byte-level BPE ids and the bytes they decode to."""
    ranks = byte_bpe.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    # Saved in between, so that an executor runs the Python workers of one step at a time.
    return byte_bpe.decode(saved(byte_bpe.encode(docs, ranks)), ranks)


STAGES = [
    ("toxicity", without_toxic),
    ("exact deduplication", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("tokenization", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written before the next one reads it."""
    docs = read(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
