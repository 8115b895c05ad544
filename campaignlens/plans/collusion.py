"""Managers, phones and addresses that keep recurring together in filings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.config import DEFAULT, CampaignConfig
from campaignlens.functions import columns as C
from campaignlens.operators.components import connected_components
from campaignlens.operators.cores import dense_core
from campaignlens.plans.places import visited_filings
from campaignlens.sources.tables import CampaignTables


def collusion_cores(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Creators, phone numbers and addresses that are each linked to at least four others of the
    same dense group by filings that hold both: managers who pass customers around.

    ``links`` counts a node's links within the core. ``group_id`` is the smallest filing id that
    holds two nodes of the group."""
    address = F.when(C.countable_address("address"), F.col("address"))
    named = {"creator": F.col("creator"), "phone": C.mobile_number("mobile"), "address": address}
    nodes = [F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in named.items()]
    present = F.filter(F.array(*nodes), lambda n: n["value"].isNotNull())
    rows = visited_filings(tables, config).select("filing_id", present.alias("nodes")).where(F.size("nodes") > 1)
    rows = rows.select("filing_id", F.posexplode("nodes").alias("at", "a"), "nodes")
    links = rows.select("filing_id", "a", F.explode(F.slice("nodes", F.col("at") + 2, F.lit(3))).alias("b"))
    links = links.groupBy("a", "b").agg(F.min("filing_id").alias("filing_id")).checkpoint()
    core = dense_core(links, config.core_links)
    # Each link joins both its ends at the first one, as a shared value.
    ends = core.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("value"))
    groups = connected_components(None, ends)
    first = (
        links.join(core, ["a", "b"], "left_semi").join(groups.withColumnRenamed("node", "a"), "a")
        .groupBy("component").agg(F.min("filing_id").alias("group_id"))
    )
    counts = ends.groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    return groups.join(counts, "node").join(first, "component").select("node.kind", "node.value", "links", "group_id")
