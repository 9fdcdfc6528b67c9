"""Streaming reports: stop, restart from the checkpoint, and end where the batch report does."""

import os
import time

import pytest
from pyspark.sql import functions as F

from patentlens.plans import classification as cls
from patentlens.plans import gov_interest as gi
from patentlens.plans import portfolio as pf
from patentlens.plans import text as tx
from patentlens.streaming import counts as st


def split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files, one sub-folder each, to land one at a time."""
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def land(paths, landing, upto):
    """Move the first ``upto`` files into the landing folder (as new file names)."""
    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(landing, f"batch{i}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, name), target)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.01")


def test_class_counts_survive_stop_and_restart(spark, sf, scratch):
    gov = spark.read.parquet(f"{sf}/gov_interest.parquet")
    org = spark.read.parquet(f"{sf}/gov_interest_org.parquet")
    paths = split_into_files(spark, gov, os.path.join(scratch, "parts"), 4)
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("landing", "table", "ckpt"))

    land(paths, landing, 2)
    records = st.read_landing(spark, landing, gov.schema, max_files_per_trigger=1)
    st.start_updates(st.class_counts_stream(records, org), table, ckpt).awaitTermination()

    land(paths, landing, 4)
    records = st.read_landing(spark, landing, gov.schema, max_files_per_trigger=1)
    q = st.start_updates(st.class_counts_stream(records, org), table, ckpt, processing_time="100 milliseconds")
    deadline = time.time() + 120
    while (q.lastProgress is None or q.lastProgress["numInputRows"] == 0) and time.time() < deadline:
        time.sleep(0.2)
    q.stop()

    records = st.read_landing(spark, landing, gov.schema, max_files_per_trigger=1)
    st.start_updates(st.class_counts_stream(records, org), table, ckpt).awaitTermination()

    got = st.current_counts(spark, table, ["rpc_num"])
    assert rows(got) == rows(gi.class_counts(gov, org))

    # A file delivered again counts again, as repeated rows do in the batch report.
    again = os.path.join(landing, "again.parquet")
    first = [n for n in os.listdir(paths[0]) if n.endswith(".parquet")][0]
    os.link(os.path.join(paths[0], first), again)
    records = st.read_landing(spark, landing, gov.schema)
    st.start_updates(st.class_counts_stream(records, org), table, ckpt).awaitTermination()
    twice = gov.unionByName(spark.read.parquet(paths[0]))
    assert rows(st.current_counts(spark, table, ["rpc_num"])) == rows(gi.class_counts(twice, org))


def test_word_counts_stream(spark, sf, scratch):
    detail = spark.read.parquet(f"{sf}/detail_text.parquet")
    paths = split_into_files(spark, detail, os.path.join(scratch, "parts"), 3)
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("landing", "table", "ckpt"))
    for upto in (1, 3):
        land(paths, landing, upto)
        records = st.read_landing(spark, landing, detail.schema)
        st.start_updates(st.word_counts_stream(records), table, ckpt).awaitTermination()
    assert rows(st.current_counts(spark, table, ["value"])) == rows(tx.detail_word_counts(detail))


def test_company_cpc_counts_and_year_top_stream(spark, sf, scratch):
    cpc = spark.read.parquet(f"{sf}/cpc.parquet")
    assignee = spark.read.parquet(f"{sf}/assignee.parquet")
    patent = spark.read.parquet(f"{sf}/patent.parquet")
    paths = split_into_files(spark, cpc, os.path.join(scratch, "parts"), 2)
    landing = os.path.join(scratch, "landing")
    for upto in (1, 2):
        land(paths, landing, upto)
        records = st.read_landing(spark, landing, cpc.schema)
        st.start_updates(st.assignee_cpc_counts_stream(records, assignee, "Norvale Limited"),
                         os.path.join(scratch, "t1"), os.path.join(scratch, "c1")).awaitTermination()
        records = st.read_landing(spark, landing, cpc.schema)
        st.start_updates(st.year_cpc_counts_stream(records, patent, 2002, 2005),
                         os.path.join(scratch, "t2"), os.path.join(scratch, "c2")).awaitTermination()
    company = st.current_counts(spark, os.path.join(scratch, "t1"), ["cpc_group"])
    assert rows(company) == rows(pf.assignee_cpc_counts(assignee, cpc, "Norvale Limited"))
    full = st.current_counts(spark, os.path.join(scratch, "t2"), ["year", "cpc_group"])
    top = st.year_top_cpc_from_counts(full, 5)
    assert rows(top) == rows(cls.year_top_cpc(patent, cpc, 2002, 2005, 5))


def test_alerts_written_once_across_restart(spark, sf, scratch):
    detail = spark.read.parquet(f"{sf}/detail_text.parquet")
    paths = split_into_files(spark, detail, os.path.join(scratch, "parts"), 3)
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "alerts", "ckpt"))
    for upto in (1, 2, 3, 3):
        land(paths, landing, upto)
        records = st.read_landing(spark, landing, detail.schema)
        st.start_alerts(st.keyword_alerts_stream(records, "cache", "coherency"), out, ckpt).awaitTermination()
    got = rows(spark.read.parquet(out))
    expected = detail.where(F.col("description_text").contains("cache") & F.col("description_text").contains("coherency"))
    assert got == rows(expected.select("patent_id", "description_length"))
    assert got


def test_snapshot_keeps_current_counts(spark, sf, scratch):
    detail = spark.read.parquet(f"{sf}/detail_text.parquet")
    paths = split_into_files(spark, detail, os.path.join(scratch, "parts"), 4)
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("landing", "table", "ckpt"))
    snap = None
    for upto in (1, 2, 3, 4):
        land(paths, landing, upto)
        records = st.read_landing(spark, landing, detail.schema)
        st.start_updates(st.word_counts_stream(records), table, ckpt).awaitTermination()
        if upto == 2:
            snap = st.snapshot_counts(spark, table, ["value"], os.path.join(scratch, "snap1"))
        if upto == 3:
            snap = st.snapshot_counts(spark, table, ["value"], os.path.join(scratch, "snap2"), previous=snap)
    with_snapshot = rows(st.current_counts(spark, table, ["value"], snapshot=snap))
    assert with_snapshot == rows(st.current_counts(spark, table, ["value"]))
    assert with_snapshot == rows(tx.detail_word_counts(detail))
