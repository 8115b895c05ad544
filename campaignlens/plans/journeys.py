"""What became of filed customers: the filing before an application, and the way to a survey.

A customer is a mobile number, however it was stored. The number confirmed at a filing's visit
counts before the one on the filing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.config import DEFAULT, CampaignConfig
from campaignlens.functions import columns as C
from campaignlens.operators.asof import nearest_event
from campaignlens.plans.base import admitted_tasks, campaign_filings
from campaignlens.sources.tables import CampaignTables


def numbered_filings(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Campaign filings with the customer's ``number`` (null without one)."""
    visits = tables.filing_visits.select("filing_id", C.mobile_number("mobile").alias("_confirmed"))
    filings = campaign_filings(tables, config).select("filing_id", "creator_id", "c_time", "phone")
    return filings.join(visits, "filing_id", "left").select(
        "filing_id", "creator_id", "c_time", F.coalesce("_confirmed", C.mobile_number("phone")).alias("number")
    )


def _time(seconds: str):
    return C.epoch_ntz() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col(seconds).cast("decimal(18,6)"))


def application_prior_filing(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Every admitted application with the latest filing of its number at or before it.

    ``same_manager`` tells whether the manager who filed the customer is also credited with the
    application. Applications without a number or an earlier filing have nulls."""
    events = numbered_filings(tables, config).where("number is not null").select(
        "number", C.epoch_seconds("c_time").alias("second"), F.struct("filing_id", "creator_id", "c_time").alias("filing")
    )
    applications = admitted_tasks(tables, config).select(
        "task_id", "credited_manager", "apply_time", C.mobile_number("mobile").alias("number"),
        C.epoch_seconds("apply_time").alias("second"),
    )
    found = nearest_event(applications, events, "number", "second", "filing")
    return found.select(
        "task_id",
        "filing.filing_id",
        F.col("filing.creator_id").alias("manager_id"),
        F.col("filing.c_time").alias("filing_time"),
        F.floor((F.col("second") - C.epoch_seconds("filing.c_time")) / 86_400).alias("days"),
        (F.col("filing.creator_id") == F.col("credited_manager")).alias("same_manager"),
    )


def customer_funnel(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """How far each filed number got within 30 days of a filing: 1 filed, 2 applied, 3 surveyed.

    From a filing the next application counts, and from that the next finished survey.
    ``filing_time`` is the earliest filing that led this far and ``reached_at`` when it did."""
    tasks = admitted_tasks(tables, config).select(
        C.mobile_number("mobile").alias("number"), C.epoch_seconds("apply_time").alias("applied"),
        C.epoch_seconds("research_over_time").alias("surveyed"),
    ).where("number is not null")
    filed = numbered_filings(tables, config).where("number is not null").select(
        "number", C.epoch_seconds("c_time").alias("filed")
    ).distinct()

    def following(rows: DataFrame, time: str, event: str) -> DataFrame:
        events = tasks.where(F.col(event).isNotNull()).select("number", F.col(event).alias(time), event)
        return nearest_event(rows, events, "number", time, event, later=True)

    in_time = F.col("filed") + config.funnel_days * 86_400
    steps = following(filed, "filed", "applied").withColumn("applied", F.when(F.col("applied") <= in_time, F.col("applied")))
    steps = following(steps, "applied", "surveyed").withColumn("surveyed", F.when(F.col("surveyed") <= in_time, F.col("surveyed")))
    stage = F.when(F.col("surveyed").isNotNull(), 3).when(F.col("applied").isNotNull(), 2).otherwise(1)
    reached = F.coalesce("surveyed", "applied", "filed")
    best = F.min(F.struct((-stage).alias("stage"), "filed", reached.alias("reached"))).alias("best")
    best_of_number = steps.groupBy("number").agg(best).select("number", "best.*")
    return best_of_number.select(
        "number", (-F.col("stage")).cast("int").alias("stage"), _time("filed").alias("filing_time"), _time("reached").alias("reached_at")
    )
