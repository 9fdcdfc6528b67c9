"""Secrets in text, found once per content by an incremental ledger.

Every version of every file is named by the SHA-256 of its content.  A ledger
table keeps, for each content, the rule versions that have searched it and what
they found.  A scan searches only the pairs of content and rule version that
the ledger lacks, each content once however many files hold it, appends the
outcome, and joins the findings back to all files.  A later scan of mostly
known files therefore costs little more than reading and hashing them, and a
new version of one rule searches old content with that rule alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlens.llm.common import full_text, saved, slices, text_bytes, with_row_keys
from patentlens.operators.joins import join_spread
from patentlens.session import folder_exists


class Rule(NamedTuple):
    """A pattern (letters, digits and cases as in ASCII) whose ``group`` must be ``least`` characters long.

    Give a rule a new ``version`` whenever anything else about it changes.
    """

    kind: str
    version: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", "1", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    Rule("access", "1", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "1", r"[0-9a-f]{24,}"),
)

LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: int, end: int>>"


def rule_name(rule: Rule) -> str:
    return f"{rule.kind}@{rule.version}"


def find(text: str, rule: Rule) -> list[tuple[int, int]]:
    """Start and end of each match, leftmost first and without overlaps; those too short are passed over."""
    group, least = rule.group, rule.least
    matches = re.finditer(rule.pattern, text, re.ASCII)
    return [m.span() for m in matches if m.end(group) - m.start(group) >= least]


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """``blob, rules, findings``; no rows before the first scan."""
    if folder_exists(spark, ledger):
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def search(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Ledger rows for ``blob, rules, text``, where ``rules`` names the rules to use."""
    known = {rule_name(r): r for r in rules}

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for text, names in zip(text_bytes(batch.column(2)), batch.column(1).to_pylist()):
                whole = text.decode("utf-8", "replace")
                found.append([{"rule": n, "start": a, "end": b} for n in names for a, b in find(whole, known[n])])
            kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, kind)], ["blob", "rules", "findings"])

    return texts.select("blob", "rules", "text").mapInArrow(compute, LEDGER_SCHEMA)


def scan(
    files: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """``doc_id, blob, spans`` for every row of ``files``; the ledger folder is created or extended.

    ``spans`` lists ``start, end`` (code points, end exclusive) and ``kind``,
    by start and then in order of the rules.  A NULL text counts as empty.
    Rows may share an id, as versions of one file do, or have none; each gets
    its own result.  Other columns are ignored, and an empty table gives an
    empty result.  A scan that fails leaves the ledger as it was.
    """
    spark = files.sparkSession
    names = F.array(*[F.lit(rule_name(r)) for r in rules])
    rows, _ = with_row_keys(files.select(id_col, text_col), text_col, id_col)
    versions = saved(rows.select("_row", F.col(id_col).alias("doc_id"), F.unhex(F.sha2(full_text(text_col), 256)).alias("blob")))

    searched = read_ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("searched"))
    unseen = (
        versions.groupBy("blob")
        .agg(F.min("_row").alias("_row"))
        .join(searched, "blob", "left")
        .select("_row", "blob", F.array_except(names, F.coalesce("searched", F.array().cast("array<string>"))).alias("rules"))
        .where(F.size("rules") > 0)
    )
    texts = rows.select("_row", full_text(text_col).alias("text")).join(unseen, "_row")
    search(texts, rules).write.mode("append").parquet(ledger)

    kinds = F.create_map(*[F.lit(v) for i, r in enumerate(rules) for v in (rule_name(r), i)])
    found = (
        read_ledger(spark, ledger)
        .select("blob", F.explode("findings").alias("f"))
        .select("blob", F.struct("f.start", kinds[F.col("f.rule")].alias("place"), "f.end").alias("span"))
        .where("span.place IS NOT NULL")
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set("span")).alias("found"))
    )
    kind_of = F.array(*[F.lit(r.kind) for r in rules])
    spans = F.transform(
        F.coalesce("found", F.array().cast(found.schema["found"].dataType)),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(kind_of, s["place"]).alias("kind")),
    )
    return join_spread(versions, found, "blob", "_row", "left").select("doc_id", "blob", spans.alias("spans"))
