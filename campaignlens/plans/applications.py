"""Application rules: the 100-day cooldown per person and bank, daily counts and the
QR-code milestones built on the surviving applications.

The cooldown compares calendar dates (``apply_date``), orders ties by apply time and
then task id, and runs per (phone, bank) and per (national id, bank). Scoring runs the
two passes as a cascade (the id pass sees only the phone pass's survivors); the audit
runs both passes over every row and keeps a row only when both keep it. The two give
different answers on purpose, and :func:`cooldown_rule_comparison` shows where.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.config import DEFAULT, CampaignConfig, Milestone
from campaignlens.operators.cooldown import cooldown_cascade, cooldown_flags
from campaignlens.operators.firsts import nth_in_group
from campaignlens.plans.base import _admitted_base
from campaignlens.sources.tables import CampaignTables

PHONE_KEY = ("mobile", "bank_id")
ID_KEY = ("id_card", "bank_id")
ORDER = ("apply_date", "apply_time", "task_id")


def _apply_day(df: DataFrame):
    return F.unix_date(F.col("apply_date"))


def application_rows(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Admitted applications that have a credited manager: the cooldown's input."""
    return _admitted_base(tables, config).where(F.col("credited_manager").isNotNull())


def cooldown_gap_rows(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Every application row with both passes' verdicts and day gaps (audit semantics)."""

    def build():
        rows = application_rows(tables, config)
        day = F.unix_date(F.col("apply_date"))
        flagged = cooldown_flags(
            rows, PHONE_KEY, day, ["apply_time"], "task_id", config.cooldown_days, 1, "phone_keep", "phone_gap_days"
        )
        return cooldown_flags(
            flagged, ID_KEY, day, ["apply_time"], "task_id", config.cooldown_days, 1, "id_keep", "id_gap_days"
        )

    return tables.remember(("application_gaps", config.rules_key), build)


def application_cooldown_gaps(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Per audited application, the cooldown verdict and day gap under the phone key and
    under the national-id key, each pass over all rows; null-key passes give nulls."""
    return cooldown_gap_rows(tables, config).select(
        "task_id", "phone_keep", "phone_gap_days", "id_keep", "id_gap_days"
    )


def surviving_applications(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Applications kept by the phone-then-id cascade, dated from the campaign start.

    Rows before the campaign start take part in both passes (they can block later
    rows) and are dropped only afterwards.
    """

    def build():
        rows = application_rows(tables, config)
        kept = cooldown_cascade(
            rows, [PHONE_KEY, ID_KEY], F.unix_date(F.col("apply_date")), ["apply_time"], "task_id",
            config.cooldown_days,
        )
        return kept.where(F.col("apply_date") >= F.lit(config.campaign_start)).withColumns(
            {"year": F.year("apply_date"), "month": F.month("apply_date")}
        )

    return tables.remember(("surviving_applications", config.rules_key), build)


def daily_applications(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Valid applications per credited manager and day."""
    return (
        surviving_applications(tables, config)
        .groupBy(F.col("credited_manager").alias("manager_id"), F.col("apply_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("applications"))
    )


def nth_application_per_code_month(
    tables: CampaignTables,
    config: CampaignConfig = DEFAULT,
    n: int = 2,
    labels: Sequence[int] = (4, 5),
) -> DataFrame:
    """The n-th surviving application of each manager, QR code and calendar month, for
    codes with a label in ``labels`` created from the campaign start."""
    rows = surviving_applications(tables, config).where(
        F.col("label").isin(*labels) & (F.to_date("qr_created") >= F.lit(config.campaign_start))
    )
    nth = nth_in_group(rows, ["credited_manager", "qrcode", "year", "month"], list(ORDER), n)
    return nth.select(
        F.col("credited_manager").alias("manager_id"),
        "qrcode",
        "year",
        "month",
        "task_id",
        "loan_apply_id",
        "apply_date",
    )


def milestone_days(tables: CampaignTables, config: CampaignConfig, milestone: Milestone) -> DataFrame:
    """Distinct codes per manager reaching ``milestone`` on each day."""
    hits = nth_application_per_code_month(tables, config, milestone.nth, [milestone.label])
    return hits.groupBy("manager_id", F.col("apply_date").alias("day")).agg(
        F.count_distinct("qrcode").alias(milestone.name)
    )


def channel_milestones(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Channel codes reaching their second valid application in a month, per manager and day."""
    return milestone_days(tables, config, config.channel)


def referral_milestones(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Existing-customer codes reaching their third valid application in a month."""
    return milestone_days(tables, config, config.referral)


def qr_valid_applications(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Distinct valid applications per QR code and calendar month."""
    return (
        surviving_applications(tables, config)
        .where(F.col("qrcode").isNotNull())
        .groupBy("qrcode", "year", "month")
        .agg(F.count_distinct("loan_apply_id").alias("valid_applications"))
    )


def cooldown_rule_comparison(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Per campaign application, whether the scoring cascade and the audit's independent
    passes keep it, to explain differences between audit lists and scorecards."""
    rows = cooldown_gap_rows(tables, config).where(F.col("apply_date") >= F.lit(config.campaign_start))
    kept = surviving_applications(tables, config).select("task_id", F.lit(True).alias("cascade_keep"))
    audit = F.coalesce(F.col("phone_keep") & F.col("id_keep"), F.lit(False))
    return (
        rows.join(kept, "task_id", "left")
        .select(
            "task_id",
            "apply_date",
            F.coalesce(F.col("cascade_keep"), F.lit(False)).alias("cascade_keep"),
            audit.alias("audit_keep"),
        )
        .withColumn("differs", F.col("cascade_keep") != F.col("audit_keep"))
    )


def qr_code_month_funnel(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Per QR code and month: admitted applications, those surviving the cooldown, and the
    day the code reached its channel or referral milestone that month."""
    rows = application_rows(tables, config).where(
        F.col("qrcode").isNotNull() & (F.col("apply_date") >= F.lit(config.campaign_start))
    )
    kept = surviving_applications(tables, config).select("task_id", F.lit(1).alias("_kept"))
    counts = (
        rows.join(kept, "task_id", "left")
        .groupBy("qrcode", F.year("apply_date").alias("year"), F.month("apply_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("admitted"), F.count("_kept").alias("surviving"))
    )
    hits = None
    for m in (config.channel, config.referral):
        h = nth_application_per_code_month(tables, config, m.nth, [m.label]).select(
            "qrcode", "year", "month", F.col("apply_date").alias("milestone_day")
        )
        hits = h if hits is None else hits.unionByName(h)
    return counts.join(hits, ["qrcode", "year", "month"], "left")


def repeat_applicants_across_banks(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """National ids (as stored) that applied at two or more banks during the campaign."""
    rows = _admitted_base(tables, config).where(
        (F.col("apply_date") >= F.lit(config.campaign_start)) & F.col("id_card").isNotNull()
    )
    return (
        rows.groupBy("id_card")
        .agg(
            F.count_distinct("bank_id").alias("banks"),
            F.count(F.lit(1)).alias("applications"),
            F.min("apply_date").alias("first_date"),
            F.max("apply_date").alias("last_date"),
        )
        .where(F.col("banks") >= 2)
    )
