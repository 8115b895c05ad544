"""The audit and the scoring of any period, started from the command line:

    spark-submit --py-files campaignlens.zip campaignlens/jobs/period.py <tables> <outputs> 2019-11-01 2019-11-30 weekly

``<tables>`` is the folder of the raw tables, ``<outputs>`` a folder for the reports.
"""

from __future__ import annotations

import argparse
import calendar
import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.config import DEFAULT
from campaignlens.jobs import batch
from campaignlens.plans.base import _admitted_base
from campaignlens.session import build_session
from campaignlens.sources.tables import CampaignTables


def day(text: str) -> dt.date:
    """A date written as yyyy-MM-dd."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"not a date as yyyy-MM-dd: {text}")
    return dt.date.fromisoformat(text)


def run_period(
    spark: SparkSession, root: str, out_root: str, first: str = "2019-11-01", last: str = "2019-11-30", mode: str = "weekly"
) -> DataFrame:
    """Audit and score the days from ``first`` to ``last``, both included.

    ``mode`` is 'weekly' (any number of days) or 'monthly' (exactly one calendar month, with
    milestones). Wrong arguments raise ``ValueError`` before anything is written. Returns one
    row per written output: job, report, part, rows.
    """
    start, end = day(first), day(last)
    if end < start:
        raise ValueError(f"the last day {last} is before the first day {first}")
    if mode not in ("weekly", "monthly"):
        raise ValueError(f"unknown mode: {mode}")
    month_end = start.replace(day=calendar.monthrange(start.year, start.month)[1])
    if mode == "monthly" and (start.day != 1 or end != month_end):
        raise ValueError(f"monthly mode needs one calendar month, not {first} to {last}")
    tables, config = CampaignTables(spark, root), DEFAULT.with_window(start, end)
    with batch.persisted([_admitted_base(tables, config)]):  # both jobs start from it
        audited = batch.audit_job(tables, f"{out_root}/audit", config)
        if mode == "monthly":
            scored = batch.monthly_scoring_job(tables, f"{out_root}/monthly", start.year, start.month, config)
        else:
            scored = batch.weekly_scoring_job(tables, f"{out_root}/weekly", config)
    return audited.select(F.lit("audit").alias("job"), "report", "part", "rows").unionByName(
        scored.select(F.lit("scoring").alias("job"), "report", F.lit("all").alias("part"), "rows")
    )


def main(arguments: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    parser = argparse.ArgumentParser(description="Audit and score a period of the campaign.")
    parser.add_argument("root", help="folder of the raw tables")
    parser.add_argument("out_root", help="folder for the reports")
    parser.add_argument("first", nargs="?", default="2019-11-01", help="first day, yyyy-MM-dd")
    parser.add_argument("last", nargs="?", default="2019-11-30", help="last day, yyyy-MM-dd")
    parser.add_argument("mode", nargs="?", default="weekly", help="weekly or monthly")
    return run_period(spark or build_session(), **vars(parser.parse_args(arguments)))


if __name__ == "__main__":
    main().show(100, truncate=False)
