"""Organisations in relation to each other: joint owners and closest rivals.

Organisations are compared by their exact names.  Every count is of distinct
patents, so repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentlens.operators.components import connected_components
from patentlens.operators.joins import by_patent, join_spread
from patentlens.plans.portfolio import ORG
from patentlens.session import saved


def co_owner_network(assignee: DataFrame) -> DataFrame:
    """Organisations with joint patents, their partners and the network they belong to.

    ``partners`` counts the organisations one shares a patent with.  A
    ``network``, named after its first organisation, is all that can be
    reached over partners.  Patents with the same owners count as one, and
    only the few owners of one patent are ever paired.
    """
    owners = assignee.where(F.col(ORG).isNotNull()).groupBy("patent_id").agg(F.sort_array(F.collect_set(ORG)).alias("owners"))
    teams = saved(owners.where(F.size("owners") > 1).select("owners").distinct())
    pairs = teams.select(F.explode("owners").alias(ORG), "owners").select(ORG, F.explode("owners").alias("partner"))
    partners = pairs.where(F.col(ORG) != F.col("partner")).distinct().groupBy(ORG).agg(F.count(F.lit(1)).alias("partners"))
    links = teams.select(F.col("owners")[0].alias("v"), F.explode("owners").alias("u"))
    found = connected_components(links).withColumnRenamed("node", ORG)
    named = saved(partners.join(found, ORG, "left").select(ORG, "partners", F.coalesce("component", ORG).alias("network")))
    sizes = named.groupBy("network").agg(F.count(F.lit(1)).alias("network_size"))
    return join_spread(named, sizes, "network", ORG).select(ORG, "partners", "network", "network_size")


def portfolios(assignee: DataFrame, cpc: DataFrame, name: str) -> DataFrame:
    """``owner, cpc_group, patents``: each owner's distinct patents per CPC group.

    Organisations whose name contains ``name`` (case-sensitive) are one owner,
    called ``name``; every other one stands for itself.
    """
    org = F.col(ORG)
    owner = F.when(org.contains(name), F.lit(name)).otherwise(org).alias("owner")
    owned = by_patent(assignee.where(org.isNotNull()).select("patent_id", owner)).distinct()
    classed = by_patent(cpc.where("cpc_group IS NOT NULL").select("patent_id", "cpc_group")).distinct()
    return owned.join(classed, "patent_id").groupBy("owner", "cpc_group").agg(F.count(F.lit(1)).alias("patents"))


def rival_similarity(held: DataFrame, name: str) -> DataFrame:
    """``owner, shared_groups, similarity`` of every owner that shares a CPC group with ``name``.

    ``held`` is a saved result of :func:`portfolios`.  Similarity is the cosine of two
    portfolios: 1 when the fields have the same proportions.  Only the
    company's own groups are joined; the lengths are sums apart.
    """
    own = held.where(F.col("owner") == name).select("cpc_group", F.col("patents").alias("own"))
    squares = held.groupBy("owner").agg(F.sum(F.col("patents") * F.col("patents")).cast("double").alias("squares"))
    company = own.agg(F.sum(F.col("own") * F.col("own")).cast("double")).scalar()
    shared = (
        held.where(F.col("owner") != name)
        .join(own, "cpc_group")
        .groupBy("owner")
        .agg(F.count(F.lit(1)).alias("shared_groups"), F.sum(F.col("patents") * F.col("own")).alias("product"))
    )
    cosine = F.least(F.lit(1.0), F.col("product") / F.sqrt(F.col("squares") * company))
    return shared.join(squares, "owner").select("owner", "shared_groups", cosine.alias("similarity"))


def closest_rivals(assignee: DataFrame, cpc: DataFrame, name: str) -> DataFrame:
    """Organisations that patent in the company's CPC groups, those with the most similar portfolio first."""
    found = rival_similarity(saved(portfolios(assignee, cpc, name)), name)
    return found.withColumnRenamed("owner", ORG).orderBy(F.desc("similarity"), ORG)


def portfolio_gaps(assignee: DataFrame, cpc: DataFrame, name: str) -> DataFrame:
    """CPC groups that the company lacks and its rivals have.

    ``rivals`` counts the owners that hold a group and share another one with
    the company; ``score`` is the sum of their similarities.
    """
    held = saved(portfolios(assignee, cpc, name))
    own = held.where(F.col("owner") == name).select("cpc_group")
    lacking = held.where(F.col("owner") != name).join(own, "cpc_group", "left_anti")
    return (
        lacking.join(rival_similarity(held, name), "owner")
        .groupBy("cpc_group")
        .agg(F.count(F.lit(1)).alias("rivals"), F.sum("similarity").alias("score"))
        .orderBy(F.desc("score"), "cpc_group")
    )
