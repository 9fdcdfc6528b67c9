"""Incremental versions of the counting reports, on Structured Streaming.

Records arrive as files in a landing folder.  Each query keeps its running
counts in Spark's state store and its progress in a checkpoint folder, so a
stopped query restarts where it left off: input is neither lost nor counted
twice.

Results go to an append-only *updates table*: after each micro-batch the
keys whose counts changed are appended with the batch id.  The current
value of a key is its row from the highest batch id (:func:`current_counts`).
A batch replayed after a failure appends the very same values again, so the
table is idempotent without ever deleting data.  Alerts use Spark's file
sink, whose commit log makes every alert appear exactly once.

The fixed table a stream is joined with is reduced to one row per patent and
saved before the stream starts, so no micro-batch computes it again.

The counts are keyed by class code, token or CPC group and have no event
time, so state holds one row per key for the life of the query.  For large
key spaces (a token vocabulary) use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from patentlens.functions.dates import grant_year
from patentlens.functions.text import space_tokens, word_in_text
from patentlens.operators.joins import by_patent, row_counts
from patentlens.operators.ranking import top_k_per_group
from patentlens.plans.portfolio import _org_contains
from patentlens.session import saved


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """A stream of the records in the files of ``folder`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(schema).format(file_format)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def start_updates(
    counts: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation, appending changed rows to ``table_path`` by batch id.

    Rows are stored in one ``batch_id=N`` folder per micro-batch, so readers
    can skip batches already folded into a snapshot (:func:`snapshot_counts`).
    """

    # A file without rows, so that the table can be read when no record has counted yet.
    empty = counts.sparkSession.createDataFrame([], counts.schema)
    empty.coalesce(1).write.mode("ignore").parquet(f"{table_path}/batch_id=-1")

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy(
            "batch_id"
        ).parquet(table_path)

    writer = counts.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _updates_after(spark: SparkSession, table_path: str, keys, value: str, snapshot: str | None) -> DataFrame:
    """Update rows, or a snapshot plus only the batches written after it."""
    updates = spark.read.parquet(table_path).select(*keys, value, F.col("batch_id").cast("long"))
    if snapshot is None:
        return updates
    snap = spark.read.parquet(snapshot).select(*keys, value, F.col("batch_id").cast("long"))
    upto = snap.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return updates
    return snap.unionByName(updates.where(F.col("batch_id") > upto))


def current_counts(
    spark: SparkSession, table_path: str, keys: Sequence[str], value: str = "count", snapshot: str | None = None
) -> DataFrame:
    """The latest value of every key in an updates table.

    With ``snapshot`` (written by :func:`snapshot_counts`), only batches
    after the snapshot are read: the ``batch_id`` filter prunes the older
    batch folders, so the read cost stays with the recent updates.
    """
    updates = _updates_after(spark, table_path, keys, value, snapshot)
    return updates.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


def snapshot_counts(
    spark: SparkSession, table_path: str, keys: Sequence[str], output_path: str, value: str = "count",
    previous: str | None = None,
) -> str:
    """Write the current value of every key, with the batch it came from, as a new snapshot.

    Readers pass the snapshot to :func:`current_counts` and read only later
    batches; ``previous`` builds on an earlier snapshot.  Nothing is deleted:
    old batch folders and snapshots stay until the operator removes them.
    """
    updates = _updates_after(spark, table_path, keys, value, previous)
    latest = updates.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value), F.max("batch_id").alias("batch_id"))
    latest.write.parquet(output_path)
    return output_path


def class_counts_stream(records: DataFrame, org: DataFrame) -> DataFrame:
    """Running joined rows per research class code of streamed government-interest records.

    The agency table is static; each record counts once per agency row of
    its patent (the agency multiplicity is joined, not the agency rows).
    """
    weights = saved(row_counts(org.select("patent_id"), ["patent_id"], "weight"))
    return (
        records.select("patent_id", "rpc_num")
        .join(weights, "patent_id")
        .groupBy("rpc_num")
        .agg(F.sum("weight").cast("bigint").alias("count"))
    )


def word_counts_stream(records: DataFrame, text: str = "description_text") -> DataFrame:
    """Running token occurrences over streamed description records."""
    return (
        records.select(F.explode(space_tokens(text)).alias("value"))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def assignee_cpc_counts_stream(records: DataFrame, assignee: DataFrame, name: str) -> DataFrame:
    """Running joined rows per CPC group of streamed classification rows, for one company."""
    n_a = saved(row_counts(assignee.where(_org_contains(name)).select("patent_id"), ["patent_id"], "n_a"))
    return (
        records.select("patent_id", "cpc_group")
        .join(n_a, "patent_id")
        .groupBy("cpc_group")
        .agg(F.sum("n_a").cast("bigint").alias("count"))
    )


def year_cpc_counts_stream(records: DataFrame, patent: DataFrame, lo: int, hi: int) -> DataFrame:
    """Running joined rows per (grant year in lo..hi, CPC group) of streamed classification rows.

    Full per-group counts live in the state; the top groups per year are
    derived from them by :func:`year_top_cpc_from_counts`.
    """
    years = by_patent(patent).distinct().select("patent_id", grant_year("patent_date").alias("year"))
    n_p = saved(row_counts(years.where(F.col("year").between(lo, hi)), ["patent_id", "year"], "n_p", dealt=True))
    return (
        records.select("patent_id", "cpc_group")
        .join(n_p, "patent_id")
        .groupBy("year", "cpc_group")
        .agg(F.sum("n_p").cast("bigint").alias("count"))
    )


def year_top_cpc_from_counts(counts: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` CPC groups per year from full (year, group, count) rows."""
    return top_k_per_group(
        counts, ["year"], [F.desc("count"), F.asc_nulls_first("cpc_group")], k, ["cpc_group", "count"], "cpc_counts"
    )


def keyword_alerts_stream(records: DataFrame, word_a: str, word_b: str) -> DataFrame:
    """Streamed description records holding both words: ``patent_id, description_length``."""
    text = F.col("description_text")
    hit = word_in_text(text, F.lit(word_a)) & word_in_text(text, F.lit(word_b))
    return records.where(hit).select("patent_id", "description_length")


def start_alerts(
    alerts: DataFrame, output_path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Append alerts to Parquet files; the file sink's log keeps each alert exactly once."""
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", output_path).option(
        "checkpointLocation", checkpoint
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
