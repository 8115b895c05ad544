"""Where filings were made: the address cap by position and by likeness instead of exact text.

Both reports look at the visits behind the filings. An address typed anew each time, or in
several spellings, escapes a cap that counts each text alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.config import DEFAULT, CampaignConfig
from campaignlens.functions import columns as C
from campaignlens.operators.components import connected_components
from campaignlens.operators.similar_text import similar_pairs, without_white_space
from campaignlens.operators.spatial import neighbourhoods, usable_position
from campaignlens.plans.base import campaign_filings
from campaignlens.sources.tables import CampaignTables


def visited_filings(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Campaign filings with a creator and a visit: ``filing_id``, ``creator`` and the visit's columns."""
    filings = campaign_filings(tables, config).where("creator is not null").select("filing_id", "creator")
    return filings.join(tables.filing_visits, "filing_id")


def filings_at_one_place(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Filings with more than the allowed number of filings of the same creator within 50 metres,
    however their addresses were written.

    ``nearby`` counts them, the filing itself included, over the whole campaign; ``addresses``
    the distinct addresses typed there. Nearness does not chain."""
    visits = visited_filings(tables, config).where(usable_position(F.col("longitude"), F.col("latitude")))
    near = neighbourhoods(visits, "creator", "address", config.place_metres)
    return near.where(F.col("nearby") > config.max_address_uses).select(
        "filing_id", "creator", "nearby", F.col("values").alias("addresses")
    )


def respelled_addresses(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Addresses that a creator wrote in several spellings and used more often in all than allowed.

    White space and the width of digits do not matter. Beyond that, two addresses are alike when
    they hold the same numbers in the same order and share most of their character pairs;
    likeness chains. ``uses`` counts the stored text, ``group_uses`` all spellings together."""
    plain = without_white_space(F.translate("address", "０１２３４５６７８９", "0123456789"))
    used = (
        visited_filings(tables, config).where(C.countable_address("address"))
        .groupBy("creator", "address").agg(F.count(F.lit(1)).alias("uses"))
        .withColumn("text", plain)
        .checkpoint()
    )
    texts = used.select("creator", F.regexp_extract_all("text", F.lit("([0-9]+)")).alias("numbers"), "text")
    pairs = similar_pairs(texts, ["creator", "numbers"], "text", config.spelling_share)
    link = F.struct("creator", "text", "other").alias("value")
    edges = pairs.select(F.explode(F.array("text", "other")).alias("end"), "creator", link)
    groups = connected_components(None, edges.select(F.struct("creator", F.col("end").alias("text")).alias("node"), "value"))
    groups = groups.select("node.creator", "node.text", F.col("component.text").alias("grouped"))
    spelled = used.join(groups, ["creator", "text"], "left").withColumn("grouped", F.coalesce("grouped", "text"))
    totals = spelled.groupBy("creator", "grouped").agg(
        F.min("address").alias("group_address"), F.sum("uses").alias("group_uses"), F.count(F.lit(1)).alias("spellings")
    )
    totals = totals.where((F.col("spellings") > 1) & (F.col("group_uses") > config.max_address_uses))
    return spelled.join(totals, ["creator", "grouped"]).select("creator", "address", "group_address", "uses", "group_uses")
