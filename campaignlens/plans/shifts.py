"""The days on which a manager's usual daily points change to a new level."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.config import DEFAULT, CampaignConfig
from campaignlens.operators.levels import cut_levels
from campaignlens.plans.scorecards import weekly_scorecard
from campaignlens.sources.tables import CampaignTables


def activity_shifts(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Stretches of days with one level of points for every manager with points in the campaign.

    A new level must last a week at least and explain more of the ups and downs than it costs, so
    single good or bad days start none. ``level`` is the stretch's mean points a day, days
    without activity included."""
    period = config.whole_campaign
    days = (period.window_end - period.window_start).days + 1
    offset = F.date_diff("day", F.lit(period.window_start))
    by_day = F.map_from_entries(F.collect_list(F.struct("offset", "points")))
    series = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda d: F.coalesce(F.try_element_at("by_day", d), F.lit(0.0)))
    points = (
        weekly_scorecard(tables, period)
        .groupBy("manager_id", offset.alias("offset")).agg(F.sum("points").alias("points"))
        .groupBy("manager_id").agg(by_day.alias("by_day"))  # one entry a day at most
        .select("manager_id", series.alias("points"))
    )
    start, shortest, penalty = period.window_start, config.min_level_days, config.level_penalty

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.column(1).flatten().to_numpy().reshape(-1, days)
            found = [
                (manager, start + dt.timedelta(a), start + dt.timedelta(b - 1), float(np.mean(values[a:b])))
                for manager, values, starts in zip(batch.column(0).to_pylist(), table, cut_levels(table, shortest, penalty))
                for a, b in zip(starts, [*starts[1:], days])
            ]
            if found:
                yield pa.record_batch([pa.array(c) for c in zip(*found)], ["manager_id", "start_day", "end_day", "level"])

    return points.mapInArrow(cut, "manager_id long, start_day date, end_day date, level double")
