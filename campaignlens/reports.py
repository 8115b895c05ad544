"""Every report and job as a function of ``(spark, root)``.

``root`` is the folder holding the raw tables (``<root>/<table>.parquet``). Reports use
the default :class:`~campaignlens.config.CampaignConfig` (window 2019-12-16 to
2019-12-22); call the functions of :mod:`campaignlens.plans` directly for other
parameters. Jobs write below ``<spark.checkpoint.dir>/campaignlens/<job>`` and return
the stored row counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.config import DEFAULT
from campaignlens.jobs import batch, period
from campaignlens.plans import (
    applications,
    audits,
    base,
    collusion,
    details,
    distinct_applicants,
    filings,
    identity,
    journeys,
    leaderboards,
    places,
    quality,
    scorecards,
    shifts,
    surveys,
)
from campaignlens.session import shared_work_dir
from campaignlens.sources import ingest
from campaignlens.sources.tables import CampaignTables
from campaignlens.streaming import applications as stream_apps
from campaignlens.streaming import busiest as stream_busiest
from campaignlens.streaming import filings as stream_filings
from campaignlens.streaming import scorecard as stream_card
from campaignlens.streaming import surveys as stream_surveys


def _t(spark: SparkSession, root: str) -> CampaignTables:
    return CampaignTables(spark, root)


def _out(spark: SparkSession, job: str) -> str:
    return f"{shared_work_dir(spark)}/campaignlens/{job}"


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh store and checkpoint folder for one run of a stream."""
    run = f"{_out(spark, 'streams')}/{name}/{uuid.uuid4().hex}"
    return f"{run}/store", f"{run}/checkpoint"


def _stream_source(root: str, table: str) -> str:
    # A file stream source reads a folder or a glob; the glob matches the table whether
    # it is stored as one Parquet file or as a folder of files.
    return f"{root}/{table}.parque[t]"


def _audit(spark: SparkSession, root: str, report: str) -> DataFrame:
    """Write an audit list with its valid and invalid rows apart, and return the whole list."""
    tables, passes = _t(spark, root), audits.all_rules_pass(audits.AUDIT_RULES[report])
    rows = audits.AUDITS[report](tables)
    return batch.split_report(tables, _out(spark, "audits"), report, rows, passes, ("valid", "invalid"))


def _qr_months(spark: SparkSession, root: str, report: str) -> DataFrame:
    """Write a QR-month report with qualified and unqualified months apart, and return it whole."""
    tables = _t(spark, root)
    rows = getattr(details, report)(tables)
    parts = ("qualified", "unqualified")
    return batch.split_report(tables, _out(spark, "qr_months"), report, rows, F.col("qualified"), parts)


# Base populations and lookups.
def admitted_tasks(spark: SparkSession, root: str) -> DataFrame:
    return base.admitted_tasks(_t(spark, root))


def survey_completion(spark: SparkSession, root: str) -> DataFrame:
    return base.survey_completion(_t(spark, root))


def campaign_filings(spark: SparkSession, root: str) -> DataFrame:
    return base.campaign_filings(_t(spark, root))


def active_banks(spark: SparkSession, root: str) -> DataFrame:
    return base.active_banks(_t(spark, root))


def manager_directory(spark: SparkSession, root: str) -> DataFrame:
    return base.manager_directory(_t(spark, root))


def survey_products(spark: SparkSession, root: str) -> DataFrame:
    return base.survey_products(_t(spark, root))


def qr_code_directory(spark: SparkSession, root: str) -> DataFrame:
    return base.qr_code_directory(_t(spark, root))


def applicant_identity_decode(spark: SparkSession, root: str) -> DataFrame:
    return base.applicant_identity_decode(_t(spark, root))


# Rule verdicts.
def application_cooldown_gaps(spark: SparkSession, root: str) -> DataFrame:
    return applications.application_cooldown_gaps(_t(spark, root))


def survey_cooldown_gaps(spark: SparkSession, root: str) -> DataFrame:
    return surveys.survey_cooldown_gaps(_t(spark, root))


def first_filing_flags(spark: SparkSession, root: str) -> DataFrame:
    return filings.first_filing_flags(_t(spark, root))


def filing_burst_flags(spark: SparkSession, root: str) -> DataFrame:
    return filings.filing_burst_flags(_t(spark, root))


def cooldown_rule_comparison(spark: SparkSession, root: str) -> DataFrame:
    return applications.cooldown_rule_comparison(_t(spark, root))


# Audit lists.
def application_audit(spark: SparkSession, root: str) -> DataFrame:
    return _audit(spark, root, "application_audit")


def survey_audit(spark: SparkSession, root: str) -> DataFrame:
    return _audit(spark, root, "survey_audit")


def filing_audit(spark: SparkSession, root: str) -> DataFrame:
    return _audit(spark, root, "filing_audit")


def rule_rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    return audits.rule_rejection_summary(_t(spark, root))


# Daily counts and milestones.
def daily_applications(spark: SparkSession, root: str) -> DataFrame:
    return applications.daily_applications(_t(spark, root))


def daily_surveys(spark: SparkSession, root: str) -> DataFrame:
    return surveys.daily_surveys(_t(spark, root))


def daily_filings(spark: SparkSession, root: str) -> DataFrame:
    return filings.daily_filings(_t(spark, root))


def channel_milestones(spark: SparkSession, root: str) -> DataFrame:
    return applications.channel_milestones(_t(spark, root))


def referral_milestones(spark: SparkSession, root: str) -> DataFrame:
    return applications.referral_milestones(_t(spark, root))


def qr_valid_applications(spark: SparkSession, root: str) -> DataFrame:
    return applications.qr_valid_applications(_t(spark, root))


def nth_application_per_code_month(spark: SparkSession, root: str) -> DataFrame:
    return applications.nth_application_per_code_month(_t(spark, root))


# Scorecards and leaderboards.
def weekly_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return scorecards.weekly_scorecard(_t(spark, root))


def monthly_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return scorecards.monthly_scorecard(_t(spark, root), DEFAULT.for_month(2019, 12))


def points_ledger(spark: SparkSession, root: str) -> DataFrame:
    return scorecards.points_ledger(_t(spark, root), DEFAULT.for_month(2019, 12))


def manager_totals(spark: SparkSession, root: str) -> DataFrame:
    return leaderboards.manager_totals(_t(spark, root))


def manager_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return leaderboards.manager_leaderboard(_t(spark, root))


def bank_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return leaderboards.bank_leaderboard(_t(spark, root))


def final_campaign_standings(spark: SparkSession, root: str) -> DataFrame:
    return leaderboards.final_campaign_standings(_t(spark, root))


def roster_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return leaderboards.roster_reconciliation(_t(spark, root))


def bank_daily_points(spark: SparkSession, root: str) -> DataFrame:
    return scorecards.bank_daily_points(_t(spark, root))


def manager_cumulative_points(spark: SparkSession, root: str) -> DataFrame:
    return scorecards.manager_cumulative_points(_t(spark, root))


def manager_weekly_points(spark: SparkSession, root: str) -> DataFrame:
    return scorecards.manager_weekly_points(_t(spark, root))


def manager_activity_funnel(spark: SparkSession, root: str) -> DataFrame:
    return scorecards.manager_activity_funnel(_t(spark, root))


# Detail lists and QR months.
def valid_filing_detail(spark: SparkSession, root: str) -> DataFrame:
    return details.valid_filing_detail(_t(spark, root))


def finished_surveys(spark: SparkSession, root: str) -> DataFrame:
    return surveys.finished_surveys(_t(spark, root))


def valid_survey_detail(spark: SparkSession, root: str) -> DataFrame:
    return details.valid_survey_detail(_t(spark, root))


def valid_application_detail(spark: SparkSession, root: str) -> DataFrame:
    return details.valid_application_detail(_t(spark, root))


def qr_month_qualification(spark: SparkSession, root: str) -> DataFrame:
    return _qr_months(spark, root, "qr_month_qualification")


def qr_month_applications(spark: SparkSession, root: str) -> DataFrame:
    return _qr_months(spark, root, "qr_month_applications")


def qr_code_month_funnel(spark: SparkSession, root: str) -> DataFrame:
    return applications.qr_code_month_funnel(_t(spark, root))


# Investigations.
def manager_filing_rejection_rates(spark: SparkSession, root: str) -> DataFrame:
    return filings.manager_filing_rejection_rates(_t(spark, root))


def repeat_applicants_across_banks(spark: SparkSession, root: str) -> DataFrame:
    return applications.repeat_applicants_across_banks(_t(spark, root))


def overused_addresses(spark: SparkSession, root: str) -> DataFrame:
    return filings.overused_addresses(_t(spark, root))


def burst_episodes(spark: SparkSession, root: str) -> DataFrame:
    return filings.burst_episodes(_t(spark, root))


def revoked_filings(spark: SparkSession, root: str) -> DataFrame:
    return filings.revoked_filings(_t(spark, root))


def disguised_repeat_filings(spark: SparkSession, root: str) -> DataFrame:
    return filings.disguised_repeat_filings(_t(spark, root))


def question_answer_rates(spark: SparkSession, root: str) -> DataFrame:
    return surveys.question_answer_rates(_t(spark, root))


def survey_gate_summary(spark: SparkSession, root: str) -> DataFrame:
    return surveys.survey_gate_summary(_t(spark, root))


def shared_phones(spark: SparkSession, root: str) -> DataFrame:
    return filings.shared_phones(_t(spark, root))


def address_use_counts(spark: SparkSession, root: str) -> DataFrame:
    return filings.address_use_counts(_t(spark, root))


def decoded_filing_phones(spark: SparkSession, root: str) -> DataFrame:
    return filings.decoded_filing_phones(_t(spark, root))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.data_quality_report(_t(spark, root))


def approx_distinct_applicants_by_bank_month(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_distinct_applicants_by_bank_month(_t(spark, root))


def approx_survey_minutes_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return surveys.approx_survey_minutes_quantiles(_t(spark, root))


def applicant_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    return identity.applicant_identity_groups(_t(spark, root))


# Ingest and jobs (write below the shared checkpoint folder).
def filings_at_one_place(spark: SparkSession, root: str) -> DataFrame:
    return places.filings_at_one_place(_t(spark, root))


def respelled_addresses(spark: SparkSession, root: str) -> DataFrame:
    return places.respelled_addresses(_t(spark, root))


def application_prior_filing(spark: SparkSession, root: str) -> DataFrame:
    return journeys.application_prior_filing(_t(spark, root))


def customer_funnel(spark: SparkSession, root: str) -> DataFrame:
    return journeys.customer_funnel(_t(spark, root))


def collusion_cores(spark: SparkSession, root: str) -> DataFrame:
    return collusion.collusion_cores(_t(spark, root))


def activity_shifts(spark: SparkSession, root: str) -> DataFrame:
    return shifts.activity_shifts(_t(spark, root))


def period_distinct_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Applicants of every run of whole campaign weeks, from newly stored daily summaries."""
    out = _out(spark, "applicant_sets")
    stored = batch.store_applicant_sets(_t(spark, root), out)
    return distinct_applicants.applicants_of_periods(stored, distinct_applicants.whole_week_periods())


def roster_from_signups(spark: SparkSession, root: str) -> DataFrame:
    return batch.roster_from_signups(_t(spark, root), _out(spark, "roster_from_signups"))


def tasks_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest(_t(spark, root), "tasks", _out(spark, "tasks_ingest"))


def filings_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest(_t(spark, root), "filings", _out(spark, "filings_ingest"))


def roster_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest(_t(spark, root), "roster", _out(spark, "roster_ingest"))


def audit_job(spark: SparkSession, root: str) -> DataFrame:
    return batch.audit_job(_t(spark, root), _out(spark, "audit_job"))


def audit_display_export(spark: SparkSession, root: str) -> DataFrame:
    return batch.audit_display_export(_t(spark, root), _out(spark, "audit_display_export"))


def chosen_period_run(spark: SparkSession, root: str) -> DataFrame:
    """Audit and weekly scoring of November 2019, given as command-line arguments."""
    return period.main([root, _out(spark, "period"), "2019-11-01", "2019-11-30", "weekly"], spark)


def weekly_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    return batch.weekly_scoring_job(_t(spark, root), _out(spark, "weekly_scoring_job"))


def monthly_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    return batch.monthly_scoring_job(_t(spark, root), _out(spark, "monthly_scoring_job"))


def leaderboard_bundle_write(spark: SparkSession, root: str) -> DataFrame:
    return batch.leaderboard_bundle_write(_t(spark, root), _out(spark, "leaderboard_bundle"))


def campaign_reports_refresh(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """A refresh over every campaign week. Give the name of a stopped ``run`` to redo only
    the weeks it had not finished; without one, a new run begins."""
    run = run or f"refresh-{uuid.uuid4().hex}"
    return batch.campaign_reports_refresh(_t(spark, root), _out(spark, "campaign_reports_refresh"), run=run)


def export_with_display_headers(spark: SparkSession, root: str) -> DataFrame:
    """The manager leaderboard exported as UTF-8 CSV with its display headers, read back."""
    board = leaderboards.manager_leaderboard(_t(spark, root))
    return batch.export_with_display_headers(board, "manager_leaderboard", _out(spark, "exports"))


# Streams (run until every available file is processed, then return the stored table).
def stream_daily_filing_counts(spark: SparkSession, root: str) -> DataFrame:
    store_root, checkpoint = _stream_dirs(spark, "daily_filing_counts")
    stream_filings.daily_filing_counts_stream(spark, _stream_source(root, "filings"), store_root, checkpoint).awaitTermination()
    return stream_filings.stored_daily_filing_counts(spark, store_root)


def stream_first_filing_per_phone(spark: SparkSession, root: str) -> DataFrame:
    store_root, checkpoint = _stream_dirs(spark, "first_filing_per_phone")
    stream_filings.first_filing_per_phone_stream(
        spark, _stream_source(root, "filings"), store_root, checkpoint
    ).awaitTermination()
    return stream_filings.stored_first_filings(spark, store_root)


def stream_application_cooldown(spark: SparkSession, root: str) -> DataFrame:
    store_root, checkpoint = _stream_dirs(spark, "application_cooldown")
    stream_apps.application_cooldown_stream(
        spark, _stream_source(root, "tasks"), _t(spark, root), store_root, checkpoint
    ).awaitTermination()
    return stream_apps.stored_survivors(spark, store_root)


def stream_daily_surveys(spark: SparkSession, root: str) -> DataFrame:
    store_root, checkpoint = _stream_dirs(spark, "daily_surveys")
    stream_surveys.daily_surveys_stream(
        spark, _stream_source(root, "tasks"), root, store_root, checkpoint
    ).awaitTermination()
    return stream_surveys.stored_daily_surveys(spark, store_root)


def stream_scorecard_upsert(spark: SparkSession, root: str) -> DataFrame:
    store_root, checkpoint = _stream_dirs(spark, "scorecard_upsert")
    sources = {table: _stream_source(root, table) for table in ("tasks", "filings")}
    stream_card.scorecard_stream(spark, sources, root, store_root, checkpoint).awaitTermination()
    return stream_card.stored_scorecard(spark, store_root)


def stream_busiest_addresses(spark: SparkSession, root: str) -> DataFrame:
    store_root, checkpoint = _stream_dirs(spark, "busiest_addresses")
    stream_busiest.busiest_addresses_stream(
        spark, _stream_source(root, "filings"), store_root, checkpoint
    ).awaitTermination()
    return stream_busiest.stored_busiest_addresses(spark, store_root)
