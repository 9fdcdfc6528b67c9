"""Connected components of a graph given as edges, by star contraction.

Each round links every node's larger neighbours to its smallest neighbour and
then every node and its smaller neighbours to their smallest; the graph ends
as stars around each component's smallest node after a number of rounds
that grows with the logarithm of the graph, however long its chains are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentlens.operators.joins import join_spread
from patentlens.session import saved


def _with_smallest(edges: DataFrame) -> DataFrame:
    """``u, v, m``: each edge with the smallest of u and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return join_spread(edges, least, "u", "v")


def _turned(edges: DataFrame, u: str, v: str) -> DataFrame:
    """Edges from the larger node to the smaller one, each once."""
    return edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).where("u <> v").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable, for each node that has a smaller one.

    ``edges`` has two columns ``u, v`` of one orderable type; direction, repeats
    and loops do not matter.  Nodes that are their component's smallest have no
    row.  Only the number of edges and a checksum reach the Spark driver.
    """
    edges = saved(_turned(edges, "u", "v"))
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _turned(_with_smallest(both).where("v > u"), "v", "m")
        small = _with_smallest(large)
        edges = saved(_turned(small.select("u", "m").unionByName(small.select(F.col("v").alias("u"), "m")), "u", "m"))
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
