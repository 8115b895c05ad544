"""The campaign's batch jobs: weekly audit, weekly and monthly scoring, the leaderboard
bundle and the late-data refresh.

Jobs compose the reports of :mod:`campaignlens.plans`, write them through the
versioned sink (:mod:`campaignlens.sources.sinks`) and return the stored row counts,
read back from what was committed. Intermediate results shared by several outputs
(cooldown survivors, valid filings) are persisted for the duration of a job, so each
rule runs once per job; they are recomputed from lineage if an executor is lost.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.config import DEFAULT, CampaignConfig
from campaignlens.plans import (
    applications, audits, details, distinct_applicants, filings, leaderboards, scorecards, signups, surveys,
)
from campaignlens.plans.base import _admitted_base
from campaignlens.sources import display, sinks
from campaignlens.sources.tables import CampaignTables

LEADERBOARD_REPORTS = ["manager_totals", "manager_leaderboard", "bank_leaderboard"]
WEEKLY_REPORTS = [
    "weekly_scorecard", *LEADERBOARD_REPORTS, "valid_filing_detail", "valid_survey_detail", "valid_application_detail",
]


@contextmanager
def persisted(frames: Iterable[DataFrame]):
    """Keep shared intermediates in memory (spilling to disk) while a job runs. Those that a
    surrounding job keeps already stay kept afterwards."""
    frames = list(frames)
    own = [f for f in frames if not f.is_cached]
    for f in own:
        f.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield frames
    finally:
        for f in own:
            f.unpersist()


def shared_rules(tables: CampaignTables, config: CampaignConfig) -> list[DataFrame]:
    """Window-independent rule outputs that most reports read."""
    return [
        _admitted_base(tables, config),
        applications.surviving_applications(tables, config),
        surveys.survey_survivors(tables, config),
        filings.valid_filings(tables, config),
    ]


def audit_job(tables: CampaignTables, out_root: str, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Write, for each audit, all rows and the valid and invalid splits of the window, as
    one bundle stamped with the window end; return (report, part, rows) as stored."""
    spark = tables.spark
    version = sinks.new_version()
    names = []
    with persisted([_admitted_base(tables, config)]):
        for report, build in audits.AUDITS.items():
            sinks.write_version(build(tables, config), out_root, report, config.window_end, version)
            written = sinks.read_version(spark, out_root, report, config.window_end, version)
            valid, invalid = audits.split_valid(written, audits.AUDIT_RULES[report])
            sinks.write_version(valid, out_root, f"{report}_valid", config.window_end, version)
            sinks.write_version(invalid, out_root, f"{report}_invalid", config.window_end, version)
            names += [report, f"{report}_valid", f"{report}_invalid"]
    sinks.commit(spark, out_root, config.window_end, version, names)
    counts = sinks.stored_counts(spark, out_root, names).where(F.col("as_of") == F.lit(config.window_end))
    report_col = F.regexp_replace("report", "_(valid|invalid)$", "")
    part = F.coalesce(F.regexp_extract("report", "_(valid|invalid)$", 1), F.lit(""))
    return counts.select(
        report_col.alias("report"), F.when(part == "", F.lit("all")).otherwise(part).alias("part"), "rows"
    )


def audit_display_export(tables: CampaignTables, out_root: str, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Write the three audit lists, each as all, valid and invalid rows, as reviewers read them:
    delimited text with display headers and every verdict in words.

    Returns, from the files read back, how many rows of each output carry each verdict word:
    report, part, header, verdict, rows."""
    version = sinks.new_version()
    outputs = []
    with persisted([_admitted_base(tables, config)]):
        for report, build in audits.AUDITS.items():
            with persisted([build(tables, config)]) as [rows]:
                valid, invalid = audits.split_valid(rows, audits.AUDIT_RULES[report])
                for part, df in (("all", rows), ("valid", valid), ("invalid", invalid)):
                    name = f"{report}_{part}"
                    headers = display.REPORT_HEADERS[report]
                    sinks.write_version(df, out_root, name, config.window_end, version, "csv", headers)
                    outputs.append((report, part, name))
    sinks.commit(tables.spark, out_root, config.window_end, version, [name for _, _, name in outputs])
    counts = []
    for report, part, name in outputs:
        stored = sinks.read_version(tables.spark, out_root, name, config.window_end, version, "csv")
        headers = [display.REPORT_HEADERS[report][rule] for rule in audits.AUDIT_RULES[report]]
        verdicts = F.array(*[F.struct(F.lit(h).alias("header"), F.col(f"`{h}`").alias("verdict")) for h in headers])
        counts.append(
            stored.select(F.lit(report).alias("report"), F.lit(part).alias("part"), F.inline(verdicts))
            .groupBy("report", "part", "header", "verdict")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
    return reduce(DataFrame.unionByName, counts)


def split_report(
    tables: CampaignTables, out_root: str, report: str, rows: DataFrame, holds: Column, parts: tuple[str, str],
    config: CampaignConfig = DEFAULT,
) -> DataFrame:
    """Write a report whole and split by ``holds`` (under the names of ``parts``) as one
    bundle stamped with the window end; return its rows as stored."""
    version = sinks.new_version()
    sinks.write_version(rows, out_root, report, config.window_end, version)
    written = sinks.read_version(tables.spark, out_root, report, config.window_end, version)
    holds = F.coalesce(holds, F.lit(False))
    for part, condition in zip(parts, (holds, ~holds)):
        sinks.write_version(written.where(condition), out_root, f"{report}_{part}", config.window_end, version)
    sinks.commit(tables.spark, out_root, config.window_end, version, [report, *(f"{report}_{p}" for p in parts)])
    return written


def _weekly_outputs(tables: CampaignTables, config: CampaignConfig, out_root: str, run: str = "") -> list[str]:
    spark = tables.spark
    version = sinks.new_version()
    sinks.write_version(
        scorecards.weekly_scorecard(tables, config), out_root, "weekly_scorecard", config.window_end, version
    )
    card = sinks.read_version(spark, out_root, "weekly_scorecard", config.window_end, version)
    outputs = {
        "manager_totals": leaderboards.manager_totals(tables, config, card),
        "manager_leaderboard": leaderboards.manager_leaderboard(tables, config, card),
        "bank_leaderboard": leaderboards.bank_leaderboard(tables, config, card),
        "valid_filing_detail": details.valid_filing_detail(tables, config),
        "valid_survey_detail": details.valid_survey_detail(tables, config),
        "valid_application_detail": details.valid_application_detail(tables, config),
    }
    for name, df in outputs.items():
        sinks.write_version(df, out_root, name, config.window_end, version)
    sinks.commit(spark, out_root, config.window_end, version, WEEKLY_REPORTS, run)
    return WEEKLY_REPORTS


def weekly_scoring_job(tables: CampaignTables, out_root: str, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Write the weekly scorecard, the leaderboard bundle and the three detail lists for
    the window, stamped with the window end; return (report, rows) as stored."""
    with persisted(shared_rules(tables, config) + [details.valid_base_applications(tables, config)]):
        reports = _weekly_outputs(tables, config, out_root)
    return (
        sinks.stored_counts(tables.spark, out_root, reports)
        .where(F.col("as_of") == F.lit(config.window_end))
        .select("report", "rows")
    )


def monthly_scoring_job(
    tables: CampaignTables, out_root: str, year: int = 2019, month: int = 12, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Write the monthly scorecard, leaderboards from it, and the qualified and
    unqualified QR months and their applications, stamped with the month's last day."""
    spark = tables.spark
    cfg = config.for_month(year, month)
    version = sinks.new_version()
    names: list[str] = []
    with persisted(shared_rules(tables, cfg) + [details.valid_base_applications(tables, cfg)]):
        sinks.write_version(
            scorecards.monthly_scorecard(tables, cfg), out_root, "monthly_scorecard", cfg.window_end, version
        )
        names.append("monthly_scorecard")
        card = sinks.read_version(spark, out_root, "monthly_scorecard", cfg.window_end, version)
        for name, build in (
            ("manager_totals", leaderboards.manager_totals),
            ("manager_leaderboard", leaderboards.manager_leaderboard),
            ("bank_leaderboard", leaderboards.bank_leaderboard),
        ):
            sinks.write_version(build(tables, cfg, card), out_root, name, cfg.window_end, version)
            names.append(name)
        for name, build in (
            ("qr_month_qualification", details.qr_month_qualification),
            ("qr_month_applications", details.qr_month_applications),
        ):
            sinks.write_version(build(tables, cfg), out_root, name, cfg.window_end, version)
            written = sinks.read_version(spark, out_root, name, cfg.window_end, version)
            names.append(name)
            qualified = written.where(F.col("qualified"))
            if name == "qr_month_applications":
                qualified = qualified.drop("qr_name")
            sinks.write_version(qualified, out_root, f"{name}_qualified", cfg.window_end, version)
            sinks.write_version(written.where(~F.col("qualified")), out_root, f"{name}_unqualified", cfg.window_end, version)
            names += [f"{name}_qualified", f"{name}_unqualified"]
    sinks.commit(spark, out_root, cfg.window_end, version, names)
    split = [n for n in names if n not in ("qr_month_qualification", "qr_month_applications")]
    return (
        sinks.stored_counts(spark, out_root, split)
        .where(F.col("as_of") == F.lit(cfg.window_end))
        .select("report", "rows")
    )


def leaderboard_bundle_write(tables: CampaignTables, out_root: str, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Write manager totals and both leaderboards as one bundle stamped with the window
    end; return (as_of, report, rows) for every committed date of the bundle."""
    spark = tables.spark
    card = scorecards.weekly_scorecard(tables, config).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.publish(
            spark,
            out_root,
            {name: getattr(leaderboards, name)(tables, config, card) for name in LEADERBOARD_REPORTS},
            as_of=config.window_end,
        )
    finally:
        card.unpersist()
    return sinks.stored_counts(spark, out_root, LEADERBOARD_REPORTS)


def roster_from_signups(tables: CampaignTables, out_root: str, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Match the sign-up forms with managers and write three tables as one bundle: ``matches``,
    the ``roster`` of matched managers of active village banks, and ``corrections``, the forms
    that a person has to look at. Returns the matches as stored."""
    matches = signups.signup_matches(tables, config).checkpoint()
    reports = {
        "matches": matches,
        "roster": signups.signed_up_roster(tables, matches, config),
        "corrections": signups.forms_to_correct(tables, matches),
    }
    version = sinks.publish(tables.spark, out_root, reports)
    return sinks.read_version(tables.spark, out_root, "matches", None, version)


def store_applicant_sets(tables: CampaignTables, out_root: str, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Write the daily applicant sets of every bank as a new committed version and return it as
    stored: further periods are answered from it without the applications."""
    name = "daily_applicant_sets"
    version = sinks.publish(tables.spark, out_root, {name: distinct_applicants.daily_applicant_sets(tables, config)})
    return sinks.read_version(tables.spark, out_root, name, None, version)


def campaign_weeks(first_monday: dt.date = dt.date(2019, 9, 16), last_sunday: dt.date = dt.date(2019, 12, 29)):
    """Monday-to-Sunday windows covering the campaign."""
    weeks = []
    start = first_monday
    while start + dt.timedelta(days=6) <= last_sunday:
        weeks.append((start, start + dt.timedelta(days=6)))
        start += dt.timedelta(days=7)
    return weeks


def window_ends_of(day: str, windows: list[tuple[dt.date, dt.date]]):
    """Generator column: the end of every listed window that contains ``day``."""
    ends = F.array(*[F.when(F.col(day).between(F.lit(start), F.lit(end)), F.lit(end)) for start, end in windows])
    return F.explode(F.filter(ends, lambda e: e.isNotNull()))


def _all_window_outputs(
    tables: CampaignTables, config: CampaignConfig, windows: list[tuple[dt.date, dt.date]], out_root: str, run: str
) -> None:
    """The weekly outputs of several windows in one pass: rule outputs are computed once,
    every row is tagged with the windows containing its day, each report is written once
    partitioned by window end, and all windows are committed together."""
    spark = tables.spark
    version = sinks.new_version()
    ends = [end for _, end in windows]
    tagged_card = scorecards.daily_scorecard(tables, config).select("*", window_ends_of("day", windows).alias("window_end"))
    sinks.write_version(tagged_card, out_root, "weekly_scorecard", None, version, as_of_col="window_end", drop_as_of_col=True)
    card = sinks.read_version_dates(spark, out_root, "weekly_scorecard", version).withColumnRenamed("as_of", "window_end")
    outputs = {
        "manager_totals": leaderboards.manager_totals(tables, config, card, ends),
        "manager_leaderboard": leaderboards.manager_leaderboard(tables, config, card, ends),
        "bank_leaderboard": leaderboards.bank_leaderboard(tables, config, card, ends),
        "valid_filing_detail": details.filing_detail_rows(tables, config)
        .withColumn("window_end", window_ends_of("c_day", windows))
        .drop("c_day"),
        "valid_survey_detail": details.survey_detail_rows(
            tables,
            config.with_window(min(start for start, _ in windows).isoformat(), max(ends).isoformat()),
            window_end=lambda day: window_ends_of(day, windows),
        ).drop("finish_day"),
        "valid_application_detail": details.valid_base_applications(tables, config).withColumn(
            "window_end", window_ends_of("apply_date", windows)
        ),
    }
    for name, df in outputs.items():
        sinks.write_version(df, out_root, name, None, version, as_of_col="window_end", drop_as_of_col=True)
    sinks.commit(spark, out_root, ends, version, WEEKLY_REPORTS, run)


def campaign_reports_refresh(
    tables: CampaignTables,
    out_root: str,
    windows: list[tuple[dt.date, dt.date]] | None = None,
    run: str = "refresh",
    config: CampaignConfig = DEFAULT,
) -> DataFrame:
    """Recompute the weekly outputs of every listed window from the whole current tables
    (so late rows reach every window they affect, look-back rules included).

    All windows not yet committed under ``run`` are computed in one pass and committed
    together; restarting the same run skips the windows it already committed and redoes
    the rest, and outputs of windows not listed stay as they were.
    """
    spark = tables.spark
    windows = windows or campaign_weeks()
    done = {
        r.as_of
        for r in sinks.commits(spark, out_root).where(F.col("run") == run).select("as_of").distinct().collect()
    }
    pending = [(start, end) for start, end in windows if end not in done]
    if pending:
        with persisted(shared_rules(tables, config) + [details.valid_base_applications(tables, config)]):
            _all_window_outputs(tables, config, pending, out_root, run)
    ends = [end for _, end in windows]
    return (
        sinks.stored_counts(spark, out_root, WEEKLY_REPORTS)
        .where(F.col("as_of").isin(*ends))
        .select(F.col("as_of").alias("window_end"), "report", "rows")
    )


def export_with_display_headers(
    df: DataFrame, report: str, out_root: str, as_of: dt.date | None = None, fmt: str = "csv"
) -> DataFrame:
    """Write one report with its display headers (CSV with a header line, or Parquet),
    commit it, and return the stored rows as read back."""
    spark = df.sparkSession
    headers = display.REPORT_HEADERS.get(report, {})
    version = sinks.publish(spark, out_root, {report: df}, as_of=as_of, fmt=fmt, headers={report: headers})
    stored = sinks.read_published(spark, out_root, report, fmt)
    if stored is None:
        return sinks.read_version(spark, out_root, report, as_of, version, fmt)
    return stored.where(F.col("as_of") == F.lit(as_of or dt.date(1970, 1, 1))).drop("as_of")
