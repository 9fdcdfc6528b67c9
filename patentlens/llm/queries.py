"""Corpus operators applied to a folder of Parquet tables.

Every function takes ``(spark, data_dir)``, runs its operator over the whole
table and returns one row per document, page or finding.  Texts and token ids
are summarised by digests here; the operators return them in full.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlens.llm import (
    byte_bpe, decontamination, exact_dedup, fill_in_middle, importance_sampling, line_dedup, periodic_runs, repeated_passages, secret_scan,
    simhash_dedup, token_files, toxicity, warc,
)
from patentlens.llm.common import read
from patentlens.session import new_work_dir


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, or where TOKENIZER_DIR points."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document; a quarter of the labels is held out of training."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = toxicity.held_out("doc_id")
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the one that stays of its equal texts."""
    found = exact_dedup.exact_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate set of each document."""
    found = simhash_dedup.near_duplicates(read(spark, data_dir, "documents"))
    hexed = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", hexed.alias("fingerprint"), "component_id")


def byte_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    found = byte_bpe.decode(byte_bpe.encode(read(spark, data_dir, "documents"), ranks), ranks)
    return found.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def token_files_roundtrip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files, read them back and locate each document."""
    tokenizer = Path(tokenizer_path("word_bpe_49k.json", tokenizer_dir)).read_text(encoding="utf-8")
    folder = new_work_dir(spark, "token-files")
    token_files.write_token_files(read(spark, data_dir, "documents"), folder, tokenizer)
    found = token_files.read_token_files(spark, folder).select("path", "doc_id", "place", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return token_files.with_starts(found).select("doc_id", "start", "n_tokens", "ids_crc32")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as compressed WARC archives and read the records back."""
    folder = new_work_dir(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item found in each document."""
    return decontamination.contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of similar lines and the number of matches of each line."""
    return line_dedup.linked_lines(read(spark, data_dir, "documents"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sampled for their resemblance to those labelled as good."""
    good = read(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return importance_sampling.resample(read(spark, data_dir, "documents"), good)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without passages of 100 bytes that occur earlier."""
    found = repeated_passages.remove_repeated(read(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        (F.octet_length("text") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.coalesce(F.octet_length("spans") / 8, F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document, searched into a new ledger: their number by kind and their places."""
    found = secret_scan.scan(read(spark, data_dir, "documents"), new_work_dir(spark, "secret-ledger"))

    def of_kind(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    places = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[of_kind(r.kind).alias(f"n_{r.kind}") for r in secret_scan.RULES],
        F.sha2(places, 256).alias("base_sha256"),
        places.alias("spans"),
    )


def runs_collapsed(docs: DataFrame) -> DataFrame:
    """Periodic runs of each document: their number, the longest one, and digests of all and of the collapsed text."""
    found = periodic_runs.collapse_runs(docs)
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    found = found.withColumn("longest", F.array_max(ranked))
    length, start, period = F.col("longest.length"), -F.col("longest.start"), -F.col("longest.period")
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def filled_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and lengths of each document's fill-in-middle version, and digests of it and of the text restored from it."""
    made = fill_in_middle.transform(read(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"),
    )
