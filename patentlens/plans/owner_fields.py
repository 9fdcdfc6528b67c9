"""A stored profile of every organisation's technology fields, updated per delivery.

A delivery holds grant, owner and CPC rows of some patents.  Beside the profile
itself, the store keeps which patents it has counted for which organisation and
field, so that a patent delivered again is not counted again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentlens.functions.dates import grant_date
from patentlens.plans.portfolio import ORG

FIELD = [ORG, "cpc_subclass"]


def delivered_fields(patent: DataFrame, assignee: DataFrame, cpc: DataFrame) -> DataFrame:
    """Each organisation, CPC subclass and patent that a delivery brings together, with the latest grant date."""
    dates = patent.groupBy("patent_id").agg(F.max(grant_date("patent_date")).alias("last_date"))
    owners = assignee.where(F.col(ORG).isNotNull()).select("patent_id", ORG).distinct()
    fields = cpc.where("cpc_subclass IS NOT NULL").select("patent_id", "cpc_subclass").distinct()
    return dates.join(owners, "patent_id").join(fields, "patent_id").select(*FIELD, "patent_id", "last_date")


def delivered_ids(delivered: DataFrame) -> Column:
    """A filter for stored rows that leaves out most patents which are not in a delivery.

    Ids are compared with the smallest and largest delivered ones of the same
    first character.  Weekly grants have neighbouring ids, so the scan of a store
    ordered by id skips nearly everything earlier.
    """
    kind = F.left("patent_id", F.lit(1))
    ranges = delivered.groupBy(kind).agg(F.min("patent_id").alias("low"), F.max("patent_id").alias("high")).collect()
    near = F.lit(False)
    for r in ranges:
        near = near | F.col("patent_id").between(r.low, r.high)
    return near


def not_counted(delivered: DataFrame, counted: DataFrame) -> DataFrame:
    """Delivered rows whose patent the profile has not counted for this organisation and field."""
    return delivered.join(counted.where(delivered_ids(delivered)), [*FIELD, "patent_id"], "left_anti")


def updated_profile(profile: DataFrame, delivered: DataFrame, new: DataFrame) -> DataFrame:
    """``profile`` with the ``new`` patents counted and the dates of all ``delivered`` ones taken in."""
    patents = new.groupBy(*FIELD).agg(F.count(F.lit(1)).alias("patents")).withColumn("last_date", F.lit(None).cast("date"))
    dates = delivered.groupBy(*FIELD).agg(F.max("last_date").alias("last_date")).withColumn("patents", F.lit(0).cast("long"))
    changes = profile.unionByName(patents).unionByName(dates)
    return changes.groupBy(*FIELD).agg(F.sum("patents").alias("patents"), F.max("last_date").alias("last_date"))
