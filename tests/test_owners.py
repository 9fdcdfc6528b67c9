"""Networks of joint owners and similar portfolios, on small made-up tables."""

import math
import random

import pytest
from pyspark.sql import functions as F

from patentlens.operators.components import connected_components
from patentlens.operators.joins import join_spread
from patentlens.plans import owners as ow

ORG = "disambig_assignee_organization"


def assignees(spark, rows):
    return spark.createDataFrame(rows, f"patent_id string, {ORG} string")


def test_a_long_chain_is_one_network(spark):
    rows = [(f"P{i}", f"owner {j:03}") for i in range(299) for j in (i, i + 1)]
    rows += rows[:40] + [("Q1", "alone"), ("Q2", None), ("Q2", "alone"), ("R", "x"), ("R", "X"), ("R", "x ")]
    random.Random(1).shuffle(rows)
    got = {r[ORG]: tuple(r)[1:] for r in ow.co_owner_network(assignees(spark, rows)).collect()}
    chain = {f"owner {j:03}": (1 if j in (0, 299) else 2, "owner 000", 300) for j in range(300)}
    assert got == chain | {name: (2, "X", 3) for name in ("X", "x", "x ")}
    assert ow.co_owner_network(assignees(spark, [("P", "one")])).count() == 0


def test_components_of_random_graphs(spark):
    r = random.Random(7)
    edges = [(r.randrange(400), r.randrange(400)) for _ in range(260)] + [(1000, n) for n in range(1001, 1500)]
    smallest = {n: n for e in edges for n in e}
    changed = True
    while changed:
        changed = False
        for u, v in edges:
            low = min(smallest[u], smallest[v])
            changed |= smallest[u] != low or smallest[v] != low
            smallest[u] = smallest[v] = low
    got = {x.node: x.component for x in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {n: s for n, s in smallest.items() if n != s}


def test_a_key_with_most_rows_is_spread(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id")).alias("key"))
    facts = spark.createDataFrame([(1, "a"), (10, "b")], "key long, fact string")
    assert join_spread(rows, facts, "key", "id").groupBy("fact").count().sort("fact").collect() == [("a", 4500), ("b", 1)]
    assert join_spread(rows, facts, "key", "id", "left").where("fact IS NULL").count() == 499


@pytest.fixture(scope="module")
def holdings(spark):
    owned = [("P1", "Acme Limited"), ("P1", "Acme Limited UK"), ("P2", "Acme Limited"), ("P3", "Twin"), ("P4", "Twin"), ("P3", "Other"), ("P5", "Far"), ("P1", "Acme Limited")]
    classed = [("P1", "A"), ("P1", "A"), ("P2", "B"), ("P3", "A"), ("P4", "B"), ("P3", "C"), ("P5", "D"), ("P5", None)]
    return assignees(spark, owned), spark.createDataFrame(classed, "patent_id string, cpc_group string")


def test_rivals_and_gaps(holdings):
    twin, other = 2 / math.sqrt(2 * 3), 1 / math.sqrt(2 * 2)
    rivals = ow.closest_rivals(*holdings, "Acme Limited").collect()
    assert [(r[0], r[1], pytest.approx(r[2])) for r in rivals] == [("Twin", 2, twin), ("Other", 1, other)]
    gaps = ow.portfolio_gaps(*holdings, "Acme Limited").collect()
    assert [(r[0], r[1]) for r in gaps] == [("C", 2)] and gaps[0].score == pytest.approx(twin + other)
    assert ow.closest_rivals(*holdings, "Nobody").count() == 0
