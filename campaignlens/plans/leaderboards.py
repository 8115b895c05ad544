"""Roster totals and leaderboards.

The roster (participating managers, typed in by hand) is the population: every roster
row gets a line, with zeros when the manager had no activity, and activity outside the
roster is left out. Matching is by account and bank name exactly as text, as written
in the roster. Leaderboards hold one row per roster row or per bank, so their global
rank windows sort a participant list, not activity data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.config import DEFAULT, CampaignConfig
from campaignlens.functions import columns as C
from campaignlens.plans.scorecards import METRICS, weekly_scorecard
from campaignlens.sources.tables import CampaignTables


def roster_ingest(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """The roster typed: ids read as integers after trimming (null when not an integer),
    names and accounts kept exactly as written, exact repeats removed."""
    return (
        tables.roster.distinct()
        .select(
            C.parse_id_text("bank_id", drop_decimal_zero=False).alias("bank_id"),
            "bank_name",
            C.parse_id_text("manager_id", drop_decimal_zero=False).alias("manager_id"),
            "manager_name",
            "account",
        )
    )


def scorecard_sums(scorecard: DataFrame, by: list[str] | None = None) -> DataFrame:
    return scorecard.groupBy(*(by or []), "bank_name", "manager_name", "account").agg(
        F.sum("points").alias("points"), *[F.sum(m).alias(m) for m in METRICS]
    )


def manager_totals(
    tables: CampaignTables,
    config: CampaignConfig = DEFAULT,
    scorecard: DataFrame | None = None,
    window_ends: list | None = None,
) -> DataFrame:
    """Window totals per roster row, matched to scorecard sums by account and bank name;
    roster rows without a match get zeros.

    With ``window_ends``, ``scorecard`` carries a ``window_end`` column and the totals
    are computed for every listed window at once (each roster row once per window)."""
    card = weekly_scorecard(tables, config) if scorecard is None else scorecard
    by = ["window_end"] if window_ends is not None else []
    sums = scorecard_sums(card, by).select(
        *by, F.col("bank_name").alias("_bank"), F.col("account").alias("_account"), "points", *METRICS
    )
    roster = roster_ingest(tables, config).select("bank_name", "manager_name", "account")
    if window_ends is not None:
        roster = roster.withColumn("window_end", F.explode(F.array(*[F.lit(e) for e in window_ends])))
    cond = (roster.account == sums._account) & (roster.bank_name == sums._bank)
    if window_ends is not None:
        cond = cond & (roster.window_end == sums.window_end)
    joined = roster.join(sums, cond, "left")
    return joined.select(
        *[roster[c] for c in by],
        "bank_name",
        "manager_name",
        "account",
        F.coalesce(F.col("points"), F.lit(0.0)).alias("points"),
        *[F.coalesce(F.col(m), F.lit(0).cast("bigint")).alias(m) for m in METRICS],
    )


def with_rank(df: DataFrame, by: list[str], value: str, name: str) -> DataFrame:
    """Add the competition rank (1, 1, 3) of ``value``, highest first, among rows equal in ``by``.

    Rows are counted per distinct value first; only those few counts are put in order, so no
    task sorts the rows themselves."""
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_rows"))
    above = Window.partitionBy(*by).orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        *[F.col(c).alias(f"_{c}") for c in by],
        F.col(value).alias("_value"),
        (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + 1).cast("int").alias(name),
    )
    same = F.col(value).eqNullSafe(F.col("_value"))
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return df.join(ranks, same).drop("_value", *[f"_{c}" for c in by])


def manager_leaderboard(
    tables: CampaignTables,
    config: CampaignConfig = DEFAULT,
    scorecard: DataFrame | None = None,
    window_ends: list | None = None,
) -> DataFrame:
    """Roster totals with competition ranks (1, 1, 3) overall and within the bank.
    Needs ``spark.checkpoint.dir``."""
    # One row per roster member, stored once: each rank reads the totals twice.
    totals = manager_totals(tables, config, scorecard, window_ends).checkpoint()
    by = ["window_end"] if window_ends is not None else []
    totals = with_rank(totals, by, "points", "overall_rank")
    totals = with_rank(totals, [*by, "bank_name"], "points", "rank_in_bank")
    return totals.select(
        *by,
        "bank_name",
        "manager_name",
        "account",
        "points",
        "overall_rank",
        "rank_in_bank",
        *METRICS,
    )


def bank_leaderboard(
    tables: CampaignTables,
    config: CampaignConfig = DEFAULT,
    scorecard: DataFrame | None = None,
    window_ends: list | None = None,
) -> DataFrame:
    """Banks ranked by mean points per roster row, inactive members included."""
    totals = manager_totals(tables, config, scorecard, window_ends).where(F.col("bank_name").isNotNull())
    by = ["window_end"] if window_ends is not None else []
    per_bank = totals.groupBy(*by, "bank_name").agg(
        F.sum("points").alias("points"),
        F.count(F.lit(1)).alias("managers"),
        *[F.sum(m).alias(m) for m in METRICS],
    )
    per_bank = per_bank.withColumn("mean_points", F.col("points") / F.col("managers"))
    return per_bank.select(
        *by,
        "bank_name",
        "points",
        "mean_points",
        F.rank().over(Window.partitionBy(*by).orderBy(F.desc("mean_points"))).alias("rank"),
        "managers",
        *METRICS,
    )


def final_campaign_standings(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """The manager leaderboard over the whole 100-day campaign with weekly weights."""
    return manager_leaderboard(tables, config.whole_campaign)


def roster_reconciliation(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Scorecard sums that no roster row picks up, and whether their account appears on
    the roster under another bank name (a likely typing mistake)."""
    sums = scorecard_sums(weekly_scorecard(tables, config))
    roster = roster_ingest(tables, config).select(F.col("bank_name").alias("_bank"), F.col("account").alias("_account"))
    unmatched = sums.join(
        roster, (sums.account == roster._account) & (sums.bank_name == roster._bank), "left_anti"
    )
    elsewhere = roster.select("_account", "_bank").distinct()
    flagged = unmatched.join(
        elsewhere,
        (unmatched.account == elsewhere._account) & ~unmatched.bank_name.eqNullSafe(elsewhere._bank),
        "left_semi",
    ).select(
        F.col("bank_name").alias("_b"), F.col("manager_name").alias("_m"), F.col("account").alias("_a"),
        F.lit(True).alias("account_on_roster"),
    )
    same_sum = (
        unmatched.bank_name.eqNullSafe(flagged._b)
        & unmatched.manager_name.eqNullSafe(flagged._m)
        & unmatched.account.eqNullSafe(flagged._a)
    )
    return unmatched.join(flagged, same_sum, "left").select(
        "bank_name",
        "manager_name",
        "account",
        "points",
        F.coalesce(F.col("account_on_roster"), F.lit(False)).alias("account_on_roster"),
    )
