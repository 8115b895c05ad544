"""Exact numbers of distinct applicants for any period, from stored daily summaries.

Distinct counts of days do not add up, sets do. Every applicant of a bank gets a number; a day's
applicants are the set bits of bitmaps, and a period's are those of its days' bitmaps combined.
Numbers follow the day of the first application, so a day's bits lie close together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.config import DEFAULT, CampaignConfig
from campaignlens.plans.base import admitted_tasks
from campaignlens.sources.tables import CampaignTables

SLICES = 64  # parts of a bank's new applicants of one day that are numbered side by side


def daily_applicant_sets(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Per bank and day the applicants of admitted applications: ``bank_id``, ``day``, ``part``
    and ``members``, a bitmap of 32,768 applicants. A day whose applicants are all unknown has
    one row with an empty bitmap."""
    seen = admitted_tasks(tables, config).select("bank_id", F.col("apply_date").alias("day"), "customer_id").distinct().checkpoint()
    new = seen.where("customer_id is not null").groupBy("bank_id", "customer_id").agg(F.min("day").alias("first_day"))
    new = new.withColumn("slice", F.pmod(F.xxhash64("customer_id"), F.lit(SLICES)))
    place = ["bank_id", "first_day", "slice"]
    before = Window.partitionBy("bank_id").orderBy("first_day", "slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = new.groupBy(*place).agg(F.count(F.lit(1)).alias("size")).select(*place, F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy(*place).orderBy("customer_id"))
    numbers = new.withColumn("own", own).join(starts, place).select("bank_id", "customer_id", (F.col("start") + F.col("own")).alias("number"))
    return (
        seen.join(numbers, ["bank_id", "customer_id"], "left")
        .groupBy("bank_id", "day", F.bitmap_bucket_number("number").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("members"))
    )


def whole_week_periods(first_monday: dt.date = dt.date(2019, 9, 23), last_sunday: dt.date = dt.date(2019, 12, 29)) -> list[tuple[dt.date, dt.date]]:
    """Every run of one or more whole weeks between two days."""
    weeks = ((last_sunday - first_monday).days + 1) // 7
    monday = [first_monday + dt.timedelta(7 * w) for w in range(weeks + 1)]
    return [(monday[a], monday[b] - dt.timedelta(1)) for a in range(weeks) for b in range(a + 1, weeks + 1)]


def applicants_of_periods(sets: DataFrame, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Distinct applicants per bank in each period (both days included), from daily sets alone.

    Days that the same periods hold are combined first, so a day is not repeated for each."""
    spark = sets.sparkSession
    bounds = sorted({day for first, last in periods for day in (first, last + dt.timedelta(1))})
    stretch = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= F.col("day")))
    joined = (
        sets.where((F.col("day") >= F.lit(bounds[0])) & (F.col("day") < F.lit(bounds[-1])))
        .groupBy("bank_id", "part", stretch.alias("stretch"))
        .agg(F.bitmap_or_agg("members").alias("members"))
    )
    number = {bound: n for n, bound in enumerate(bounds, 1)}
    held = [(n, first, last) for first, last in set(periods) for n in range(number[first], number[last + dt.timedelta(1)])]
    wanted = F.broadcast(spark.createDataFrame(held, "stretch int, first_day date, last_day date"))
    return (
        joined.join(wanted, "stretch")
        .groupBy("bank_id", "first_day", "last_day", "part")
        .agg(F.bitmap_or_agg("members").alias("members"))
        .groupBy("bank_id", "first_day", "last_day")
        .agg(F.sum(F.bitmap_count("members")).alias("applicants"))
    )
