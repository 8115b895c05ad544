"""Scorecards: daily points per manager, and views built on them.

The three daily counts are aligned with one ``unionByName`` and a grouped sum (one
shuffle) rather than a chain of full outer joins. Managers then come from the manager
table and are kept only when their own bank is an active village bank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.config import DEFAULT, CampaignConfig
from campaignlens.functions import columns as C
from campaignlens.plans.applications import (
    application_rows,
    channel_milestones,
    daily_applications,
    nth_application_per_code_month,
    referral_milestones,
    surviving_applications,
)
from campaignlens.plans.base import active_banks, campaign_filings, manager_names
from campaignlens.plans.filings import daily_filings, valid_filings
from campaignlens.plans.surveys import daily_surveys, passing_surveys, survey_rows
from campaignlens.sources.tables import CampaignTables

METRICS = ["filings", "applications", "surveys"]
MILESTONES = ["channels", "referrals"]


def _aligned(parts: dict[str, DataFrame], all_metrics: list[str]) -> DataFrame:
    frames = []
    for metric, df in parts.items():
        cols = [F.col(metric).cast("bigint").alias(m) if m == metric else F.lit(0).cast("bigint").alias(m) for m in all_metrics]
        frames.append(df.select("manager_id", "day", *cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _attach_managers(df: DataFrame, tables: CampaignTables, config: CampaignConfig) -> DataFrame:
    managers = manager_names(tables)
    return df.join(managers, "manager_id").join(active_banks(tables, config), "bank_id")


def daily_scorecard(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Points per manager and day for every day with activity (no window): filings 1,
    applications 3, surveys 4, for managers of active village banks."""

    def build():
        parts = {
            "filings": daily_filings(tables, config),
            "applications": daily_applications(tables, config),
            "surveys": daily_surveys(tables, config),
        }
        sums = _aligned(parts, METRICS).groupBy("manager_id", "day").agg(*[F.sum(m).alias(m) for m in METRICS])
        points = C.weighted_score(
            {"filings": config.filing_points, "applications": config.application_points, "surveys": config.survey_points}
        )
        return _attach_managers(sums, tables, config).select(
            "day", "manager_id", "bank_id", "bank_name", "account", "manager_name",
            points.alias("points"), *METRICS,
        )

    return tables.remember(("daily_scorecard", config.rules_key), build)


def weekly_scorecard(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Daily points per manager in the window: filings 1, applications 3, surveys 4."""
    return daily_scorecard(tables, config).where(C.in_window("day", config))


def monthly_scorecard(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Daily points per manager for the window (a calendar month), adding 2.5 points per
    channel and referral milestone on days the manager also has applications or surveys."""

    def build():
        all_metrics = METRICS + MILESTONES
        parts = {
            "filings": daily_filings(tables, config),
            "applications": daily_applications(tables, config),
            "surveys": daily_surveys(tables, config),
            "channels": channel_milestones(tables, config),
            "referrals": referral_milestones(tables, config),
        }
        parts = {k: v.where(C.in_window("day", config)) for k, v in parts.items()}
        sums = _aligned(parts, all_metrics).groupBy("manager_id", "day").agg(
            *[F.sum(m).alias(m) for m in all_metrics]
        )
        # Daily counts are at least one wherever a pair is present, so the sums tell
        # which pairs have filings, applications or surveys.
        present = F.col("filings") + F.col("applications") + F.col("surveys") > 0
        scored = F.col("applications") + F.col("surveys") > 0
        sums = sums.where(present).withColumns(
            {m: F.when(scored, F.col(m)).otherwise(F.lit(0).cast("bigint")) for m in MILESTONES}
        )
        points = C.weighted_score(
            {
                "filings": config.filing_points,
                "applications": config.application_points,
                "surveys": config.survey_points,
                "channels": config.channel.weight,
                "referrals": config.referral.weight,
            }
        )
        return _attach_managers(sums, tables, config).select(
            "day", "manager_id", "bank_id", "bank_name", "account", "manager_name",
            points.alias("points"), "filings", "channels", "referrals", "applications", "surveys",
        )

    return tables.remember(("monthly_scorecard", config), build)


def points_ledger(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Every item that earns points in the window (a calendar month), one row each, so that a
    manager's rows of a day add up to the monthly scorecard."""

    def items(df: DataFrame, kind: str, item: str, manager: str, day: str | Column, points: float) -> DataFrame:
        return df.where(F.col(manager).isNotNull()).select(
            F.lit(kind).alias("kind"), F.col(item).alias("item_id"), F.col(manager).alias("manager_id"),
            (F.col(day) if isinstance(day, str) else day).alias("day"), F.lit(float(points)).alias("points"),
        ).where(C.in_window("day", config))

    filed = items(valid_filings(tables, config), "filing", "filing_id", "creator_id", "c_day", config.filing_points)
    applied = items(
        surviving_applications(tables, config), "application", "task_id", "credited_manager", "apply_date",
        config.application_points,
    )
    surveyed = items(
        passing_surveys(tables, config), "survey", "task_id", "a_user_id", F.to_date("research_over_time"),
        config.survey_points,
    )
    reached = [
        items(
            nth_application_per_code_month(tables, config, m.nth, [m.label]), kind, "qrcode", "manager_id",
            "apply_date", m.weight,
        )
        for kind, m in (("channel", config.channel), ("referral", config.referral))
    ]
    # A milestone earns points only on a day that also has applications or surveys.
    scored = applied.unionByName(surveyed)
    reached = reached[0].unionByName(reached[1]).join(
        scored.select("manager_id", "day").distinct(), ["manager_id", "day"], "left_semi"
    )
    rows = filed.unionByName(scored).unionByName(reached)
    return _attach_managers(rows, tables, config).select("kind", "item_id", "manager_id", "bank_id", "day", "points")


def bank_daily_points(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Daily points and counts per active village bank, summed over its managers."""
    return (
        weekly_scorecard(tables, config)
        .groupBy("bank_id", "bank_name", "day")
        .agg(
            F.sum("points").alias("points"),
            *[F.sum(m).alias(m) for m in METRICS],
            F.count(F.lit(1)).alias("active_managers"),
        )
    )


def manager_cumulative_points(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Running total of each manager's points day by day over the whole campaign.
    One row per manager-day with activity, so a manager's partition is bounded by the
    number of campaign days."""
    card = weekly_scorecard(tables, config.whole_campaign)
    w = Window.partitionBy("manager_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return card.select("manager_id", "day", "points", F.sum("points").over(w).alias("cumulative_points"))


def manager_weekly_points(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Points per manager per Monday-to-Sunday week, with the change from the week before."""
    card = weekly_scorecard(tables, config.whole_campaign)
    week = F.date_sub(F.col("day"), F.weekday("day"))
    weekly = card.groupBy("manager_id", week.alias("week_start")).agg(F.sum("points").alias("points"))
    previous = weekly.select(
        "manager_id", F.date_add("week_start", 7).alias("week_start"), F.col("points").alias("previous_points")
    )
    return (
        weekly.join(previous, ["manager_id", "week_start"], "left")
        .withColumn("previous_points", F.coalesce(F.col("previous_points"), F.lit(0.0)))
        .withColumn("change", F.col("points") - F.col("previous_points"))
    )


FUNNEL = [
    "filings_raw", "filings_valid", "applications_raw", "applications_valid", "surveys_raw", "surveys_valid",
]


def manager_activity_funnel(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Per manager and day since the campaign start: activity as recorded beside
    activity that survives the rules, for each kind of work, to show where each rule
    removes points. Raw rows are the rules' own inputs (filings with a phone by their
    creator, admitted applications by credited manager, campaign surveys by handling
    manager); all counts come from one union and one grouped sum."""
    start = F.lit(config.campaign_start)

    def part(df: DataFrame, manager: str, day, metric: str) -> DataFrame:
        return df.where(F.col(manager).isNotNull()).select(
            F.col(manager).alias("manager_id"), day.alias("day"), F.lit(metric).alias("_metric")
        )

    raw_filings = campaign_filings(tables, config).where("has_raw_phone")
    parts = [
        part(raw_filings, "creator_id", F.col("c_day"), "filings_raw"),
        part(valid_filings(tables, config), "creator_id", F.col("c_day"), "filings_valid"),
        part(application_rows(tables, config).where(F.col("apply_date") >= start), "credited_manager",
             F.col("apply_date"), "applications_raw"),
        part(surviving_applications(tables, config), "credited_manager", F.col("apply_date"), "applications_valid"),
        part(survey_rows(tables, config), "a_user_id", F.to_date("research_over_time"), "surveys_raw"),
        part(passing_surveys(tables, config), "a_user_id", F.to_date("research_over_time"), "surveys_valid"),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return (
        union.where(F.col("day").isNotNull())
        .groupBy("manager_id", "day")
        .agg(*[F.count_if(F.col("_metric") == m).alias(m) for m in FUNNEL])
    )
