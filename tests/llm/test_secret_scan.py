import random
import re

from pyspark.sql import functions as F

from patentlens.llm import secret_scan as ss
from tests.llm.corpus import ODD_TEXTS, documents

# Keys and passwords here are made up for the test.
PIECES = ["password", "API_KEY", "api key", "secret", "token", '"', "'", " ", "  ", ":", "=", "abc", "hunter22", "AKIA", "ABCDEFGH12345678", "0f" * 7, "deadbeef", "ſ", "K", "\n", "é", ","]


def by_hand(text):
    """Matches taken from the left and judged afterwards, hex runs whole."""
    found = []
    for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.A | re.I):
        found += [(m.start(), 0, m.end(), "assign")] if len(m[2]) >= 6 else []
    for place, kind, pattern, least in ((1, "access", "AKIA[A-Z0-9]+", 20), (2, "hex", "[0-9a-f]+", 24)):
        found += [(m.start(), place, m.end(), kind) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def spans(result):
    return {r.doc_id: [tuple(s) for s in r.spans] for r in result.collect()}


def test_every_text_is_searched(spark, scratch):
    r = random.Random(2)
    texts = ODD_TEXTS + ["".join(r.choices(PIECES, k=r.randrange(12))) for _ in range(3000)]
    got = spans(ss.scan(documents(spark, texts), f"{scratch}/ledger"))
    assert got == {i: by_hand(t or "") for i, t in enumerate(texts)}
    assert ss.scan(documents(spark, []), f"{scratch}/empty").count() == 0


def test_only_unseen_content_and_rules_are_searched(spark, scratch):
    ledger = f"{scratch}/ledger"
    old = documents(spark, ["token=abcdef", "plain", "token=abcdef", None])
    ss.scan(old, ledger)
    assert ss.read_ledger(spark, ledger).count() == 3
    # The same file again, now with another text, and a copy of an old one.
    versions = old.unionByName(documents(spark, ["token=ghijkl", "plain"]))
    assert sorted((r.doc_id, len(r.spans)) for r in ss.scan(versions, ledger).collect()) == [(0, 1), (0, 1), (1, 0), (1, 0), (2, 1), (3, 0)]
    assert ss.read_ledger(spark, ledger).count() == 4
    wider = (ss.Rule("assign", "2", "(?:token|plain).*"), *ss.RULES[1:])
    assert spans(ss.scan(old, ledger, wider)) == {0: [(0, 12, "assign")], 1: [(0, 5, "assign")], 2: [(0, 12, "assign")], 3: []}
    again = ss.read_ledger(spark, ledger).where(F.array_contains("rules", "assign@2"))
    assert [r.rules for r in again.collect()] == [["assign@2"]] * 3
    assert spans(ss.scan(old, ledger)) == {0: [(0, 12, "assign")], 1: [], 2: [(0, 12, "assign")], 3: []}


def test_rows_without_an_id(spark, scratch):
    docs = documents(spark, ["token=abcdef", "token=abcdef", "x"]).withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(len(r.spans) for r in ss.scan(docs, f"{scratch}/ledger").collect()) == [0, 1, 1]
