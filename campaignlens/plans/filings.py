"""Filing rules: first filing per phone, bursts, peak-season answer and address cap.

Order matters and history matters: address uses are counted over the whole campaign
before phone de-duplication, the first filing of a phone is taken across all managers
and banks, and the burst timeline of a creator holds only first filings and crosses
midnight. A report window is applied only at the very end.

The rules read ids, keys and times alone. Whole filings are shuffled by id once, to be
de-duplicated and meet their verdicts, and once more for their address uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.config import DEFAULT, CampaignConfig
from campaignlens.functions import columns as C
from campaignlens.operators.firsts import first_ids, first_rows, flag_first, group_counts, keep_first
from campaignlens.operators.neighbors import DAY_SECONDS, burst_flags, lone_ids, neighbor_times, run_ids
from campaignlens.plans.base import campaign_filing_rows, campaign_filings
from campaignlens.sources.tables import CampaignTables, distinct_rows

PHONE_ORDER = ["c_time"]


def _seconds(df: DataFrame) -> DataFrame:
    return df.withColumn("_ts", C.epoch_seconds("c_time"))


def with_address_uses(df: DataFrame, filings: DataFrame) -> DataFrame:
    """Add ``uses``: filings of the same creator and address (junk addresses and null
    creators are not counted and get null). ``filings`` may hold repeated rows."""
    uses = distinct_rows(filings.select("filing_id", "creator", "address"))
    return group_counts(df, ["creator", "address"], "uses", C.countable_address("address"), uses)


def first_filing_flags(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Whether each campaign filing is the earliest of its phone (as stored) across all
    managers and banks, and how many filings share the phone (null phones together)."""
    cf = campaign_filings(tables, config)
    flagged = flag_first(cf, ["phone"], PHONE_ORDER, "filing_id", "is_first")
    counts = cf.groupBy("phone").agg(F.count(F.lit(1)).alias("phone_rows"))
    return flagged.join(counts, flagged.phone.eqNullSafe(counts.phone), "left").select(
        "filing_id", flagged.phone, "is_first", "phone_rows"
    )


def _creator_bursts(first_rows: DataFrame, config: CampaignConfig) -> DataFrame:
    rows = _seconds(first_rows.where(F.col("creator").isNotNull()))
    return burst_flags(rows, ["creator"], "_ts", "filing_id", config.burst_seconds).drop("_ts")


def _calm_ids(first_rows: DataFrame, config: CampaignConfig) -> DataFrame:
    """Ids of the first filings that are in no burst of their creator."""
    rows = _seconds(first_rows.where(F.col("creator").isNotNull()))
    return lone_ids(rows, ["creator"], "_ts", "filing_id", config.burst_seconds)


def filing_burst_flags(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Burst verdict of first filings with a creator: a filing within three minutes of its
    creator's previous or next first filing fails, as does that neighbour."""
    cf = campaign_filings(tables, config)
    firsts = keep_first(cf, ["phone"], PHONE_ORDER, "filing_id")
    return _creator_bursts(firsts, config).select("filing_id", "creator", "prev_gap_seconds", "burst_ok")


def valid_filings(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Scoring's valid filings: first per phone (null creators compete), then no burst
    among the remaining rows of the creator, a real season answer and an address used
    at most eight times."""

    def build():
        rows = campaign_filing_rows(tables.filings, config).where("has_raw_phone")
        firsts = first_rows(rows, ["phone"], PHONE_ORDER, "filing_id", ["creator", "c_time"])
        kept = distinct_rows(rows.where(C.season_ok("season")).join(_calm_ids(firsts, config), "filing_id", "left_semi"))
        return with_address_uses(kept, rows).where(F.col("uses") <= config.max_address_uses)

    return tables.remember(("valid_filings", config.rules_key), build)


def daily_filings(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Valid filings per creator and day."""
    return (
        valid_filings(tables, config)
        .groupBy(F.col("creator_id").alias("manager_id"), F.col("c_day").alias("day"))
        # Unreadable creator ids count nothing.
        .agg(F.count("creator_id").alias("filings"))
        .where(F.col("filings") > 0)
    )


def audited_filings(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Every filing with a bank text, with its four verdicts (not yet windowed)."""

    def build():
        rows = campaign_filing_rows(tables.filings, config).where("has_bank")
        firsts = first_rows(rows, ["phone"], PHONE_ORDER, "filing_id", ["creator", "c_time"])
        flagged = rows.join(firsts.select("filing_id", F.lit(True).alias("_first")), "filing_id", "left").join(
            _calm_ids(firsts, config).withColumn("_calm", F.lit(True)), "filing_id", "left"
        )
        is_first, calm = (F.coalesce(F.col(c), F.lit(False)) for c in ("_first", "_calm"))
        flagged = distinct_rows(
            flagged.select(
                *rows.columns, is_first.alias("is_first"), F.when(is_first & F.col("creator").isNotNull(), calm).alias("burst_ok")
            )
        )
        return with_address_uses(flagged, rows).withColumns(
            {
                "season_ok": C.season_ok("season"),
                "address_ok": F.coalesce(F.col("uses") <= config.max_address_uses, F.lit(False)),
            }
        )

    return tables.remember(("audited_filings", config.rules_key), build)


def address_use_counts(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Uses of each address per creator over campaign filings (exact text)."""
    cf = campaign_filings(tables, config)
    return (
        cf.where(F.col("creator").isNotNull() & C.countable_address("address"))
        .groupBy("creator", "address")
        .agg(F.count(F.lit(1)).alias("uses"))
    )


def overused_addresses(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Addresses a creator used more than the cap, with phones and time span."""
    cf = campaign_filings(tables, config)
    return (
        cf.where(F.col("creator").isNotNull() & C.countable_address("address"))
        .groupBy("creator", "address")
        .agg(
            F.count(F.lit(1)).alias("uses"),
            F.count_distinct("phone").alias("phones"),
            F.min("c_time").alias("first_time"),
            F.max("c_time").alias("last_time"),
        )
        .where(F.col("uses") > config.max_address_uses)
    )


def shared_phones(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Phones filed by two or more creators, with the creator of the phone's first filing."""
    cf = campaign_filings(tables, config).where(F.col("phone").isNotNull() & F.col("creator").isNotNull())
    first = F.min(F.struct("c_time", "filing_id", "creator"))
    return (
        cf.groupBy("phone")
        .agg(
            F.count_distinct("creator").alias("creators"),
            F.count(F.lit(1)).alias("filings"),
            first.alias("_first"),
        )
        .where(F.col("creators") >= 2)
        .select(
            "phone", "creators", "filings",
            F.col("_first.creator").alias("first_creator"), F.col("_first.c_time").alias("first_time"),
        )
    )


def burst_episodes(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Maximal runs (two or more) of a creator's first filings, each within the burst
    limit of the previous one, for fraud review."""
    flags = filing_burst_flags(tables, config)
    rows = campaign_filings(tables, config).select("filing_id", "c_time").join(
        flags.where(~F.col("burst_ok")), "filing_id"
    )
    rows = _seconds(rows).withColumn(
        "_start", F.coalesce(F.col("prev_gap_seconds") > config.burst_seconds, F.lit(True))
    )
    # Filings of one second belong to one run, so the runs are built from distinct seconds.
    seconds = rows.groupBy("creator", "_ts", "c_time").agg(
        F.min("filing_id").alias("filing_id"), F.bool_or("_start").alias("_start"), F.count(F.lit(1)).alias("_n")
    )
    labelled = run_ids(seconds, ["creator"], "_ts", "filing_id", "_start", "first_filing_id")
    return labelled.groupBy("first_filing_id", "creator").agg(
        F.min("c_time").alias("start_time"), F.max("c_time").alias("end_time"), F.sum("_n").alias("filings")
    )


def decoded_filing_phones(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Preferred phone of every campaign filing in clear text: plain numbers (starting
    with '1') as they are, others decoded from Base64, malformed ones null."""
    return campaign_filings(tables, config).select(
        "filing_id", F.col("phone").alias("phone_stored"), C.decode_mixed("phone").alias("phone_text")
    )


def manager_filing_rejection_rates(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Per creator: campaign filings, valid filings, filings that lost the first-filing
    race for their phone, and the share rejected."""
    rows = campaign_filings(tables, config).where("has_raw_phone")
    firsts = first_ids(rows, ["phone"], PHONE_ORDER, "filing_id").withColumn("_first", F.lit(1))
    valid = valid_filings(tables, config).select("filing_id", F.lit(1).alias("_valid"))
    return (
        rows.where(F.col("creator_id").isNotNull())
        .join(firsts, "filing_id", "left")
        .join(valid, "filing_id", "left")
        .groupBy(F.col("creator_id").alias("manager_id"))
        .agg(
            F.count(F.lit(1)).alias("filings"),
            F.count("_valid").alias("valid"),
            F.count_if(F.col("_first").isNull()).alias("not_first"),
        )
        .withColumn("invalid_share", 1.0 - F.col("valid") / F.col("filings"))
    )


def revoked_filings(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Filings that counted when their week (Monday to Sunday) was scored but count no longer.

    Two rules look ahead: later filings of the same creator can push an address over the cap,
    or follow within the burst limit. Both are evaluated twice, over the rows up to the end of
    the filing's week and over all rows; ``uses_then`` and ``uses_now`` are the address uses."""
    rows = campaign_filings(tables, config).where("has_raw_phone").withColumn(
        "week_end", F.date_add("c_day", 6 - F.weekday("c_day"))
    )
    address = Window.partitionBy("_creator", "_address")  # holds one row per week
    uses = (
        rows.where(F.col("creator").isNotNull() & C.countable_address("address"))
        .groupBy(F.col("creator").alias("_creator"), F.col("address").alias("_address"), F.col("week_end").alias("_week"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            "_creator", "_address", "_week",
            F.sum("_n").over(address.orderBy("_week")).alias("uses_then"),
            F.sum("_n").over(address).alias("uses_now"),
        )
    )
    firsts = keep_first(rows, ["phone"], PHONE_ORDER, "filing_id").where(F.col("creator").isNotNull())
    near = neighbor_times(_seconds(firsts), ["creator"], "_ts", "filing_id")
    after_week = (F.unix_date("week_end") + 1).cast("bigint") * DAY_SECONDS
    follows = F.coalesce(F.col("_next_time") - F.col("_ts") <= config.burst_seconds, F.lit(False))
    near = near.where(
        C.season_ok("season")
        & F.col("creator_id").isNotNull()
        & F.coalesce(F.col("_ts") - F.col("_prev_time") > config.burst_seconds, F.lit(True))
        & (~follows | (F.col("_next_time") >= after_week))
    ).withColumn("_follows", follows)
    same = (
        F.col("creator").eqNullSafe(F.col("_creator"))
        & F.col("address").eqNullSafe(F.col("_address"))
        & F.col("week_end").eqNullSafe(F.col("_week"))
    )
    return (
        near.join(uses, same)
        .where(
            (F.col("uses_then") <= config.max_address_uses)
            & ((F.col("uses_now") > config.max_address_uses) | F.col("_follows"))
        )
        .select("filing_id", F.col("creator_id").alias("manager_id"), F.col("c_day").alias("day"), "week_end", "uses_then", "uses_now")
    )


def disguised_repeat_filings(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Filings credited as the first of their phone although the same number was filed before
    in another spelling (encoded, prefixed, spaced or full-width), with that number's first
    filing. Texts that are no mobile number (11 digits starting with 1) take no part."""
    cf = campaign_filings(tables, config).where(F.col("phone").isNotNull())
    spellings = cf.groupBy("phone").agg(F.min(F.struct("c_time", "filing_id", "creator")).alias("own"))
    numbers = spellings.select(C.mobile_number("phone").alias("number"), "own").where(F.col("number").isNotNull())
    first = numbers.groupBy("number").agg(F.min("own").alias("first"))
    return (
        numbers.join(first, "number")
        .where(F.col("own.filing_id") != F.col("first.filing_id"))
        .select(
            F.col("own.filing_id").alias("filing_id"), "number", F.col("own.creator").alias("creator"),
            F.col("own.c_time").alias("c_time"), F.col("first.filing_id").alias("first_filing_id"),
            F.col("first.creator").alias("first_creator"),
        )
    )
