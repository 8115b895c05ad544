"""Cross-identity grouping of applicants.

Applicant records that share a decoded phone or a decoded national id, directly or
through a chain of such links, belong to one person. The per-bank cooldown keys see
them as different people; this grouping makes them visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.config import DEFAULT, CampaignConfig
from campaignlens.operators.components import connected_components
from campaignlens.plans.base import applicant_identity_decode
from campaignlens.sources.tables import CampaignTables


def applicant_identity_groups(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Per applicant: the smallest applicant id of its identity group and the group size."""
    decoded = applicant_identity_decode(tables, config)
    values = F.array(
        F.struct(F.lit("mobile").alias("kind"), F.col("mobile_text").alias("text")),
        F.struct(F.lit("id_card").alias("kind"), F.col("id_card_text").alias("text")),
    )
    edges = (
        decoded.select(F.col("id").alias("node"), F.inline(values))
        .where(F.col("text").isNotNull() & (F.col("text") != ""))
        .select("node", F.struct("kind", "text").alias("value"))
    )
    labels = connected_components(decoded.select(F.col("id").alias("node")), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("applicant_id"), F.col("component").alias("group_id"), "group_size"
    )
