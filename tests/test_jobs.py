"""Batch jobs write complete, replaceable bundles through the versioned sink."""

import datetime as dt
import tempfile

import pytest

from campaignlens.config import DEFAULT
from campaignlens.jobs import batch
from campaignlens.plans import  leaderboards, scorecards
from campaignlens.sources import display, sinks
from campaignlens.sources.tables import CampaignTables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return CampaignTables(spark, f"{data_dir}/sf0.01")


def counts(df, *keys):
    def key(r):
        return r[keys[0]] if len(keys) == 1 else tuple(r[k] for k in keys)

    return {key(r): r["rows"] for r in df.collect()}


def test_uncommitted_version_is_invisible(spark, tables):
    out = tempfile.mkdtemp(prefix="bundle-")
    got = counts(batch.leaderboard_bundle_write(tables, out), "as_of", "report")
    board = leaderboards.manager_leaderboard(tables, DEFAULT)
    # A write that stops before its commit record: its files exist but are not read.
    sinks.write_version(board.union(board), out, "manager_leaderboard", DEFAULT.window_end, sinks.new_version())
    after = counts(sinks.stored_counts(spark, out, batch.LEADERBOARD_REPORTS), "as_of", "report")
    assert after == got
    assert got[(DEFAULT.window_end, "manager_leaderboard")] == board.count()


def test_refresh_restart_redoes_only_unfinished_windows(spark, tables):
    out = tempfile.mkdtemp(prefix="refresh-")
    windows = [(dt.date(2019, 12, 9), dt.date(2019, 12, 15)), (dt.date(2019, 12, 16), dt.date(2019, 12, 22))]
    batch.campaign_reports_refresh(tables, out, windows[:1], run="r1")
    before = sinks.commits(spark, out).count()
    result = counts(batch.campaign_reports_refresh(tables, out, windows, run="r1"), "window_end", "report")
    assert sinks.commits(spark, out).count() == before + 1
    assert result[(dt.date(2019, 12, 22), "weekly_scorecard")] == scorecards.weekly_scorecard(tables, DEFAULT).count()
    assert len(result) == 2 * len(batch.WEEKLY_REPORTS)


def test_csv_export_keeps_spaces_and_symbols(spark):
    out = tempfile.mkdtemp(prefix="export-text-")
    # Made-up names for the test: padded with ASCII and full-width spaces, with symbols.
    rows = [(" 村镇银行 ", "  王五", "acc 1 ", 1.5), ("银行（测试）%/", "李四　", None, 0.0)]
    df = spark.createDataFrame(rows, "bank_name string, manager_name string, account string, points double")
    stored = batch.export_with_display_headers(df, "manager_totals", out, fmt="csv")
    headers = display.REPORT_HEADERS["manager_totals"]
    got = sorted(
        (r[headers["bank_name"]], r[headers["manager_name"]], r[headers["account"]]) for r in stored.collect()
    )
    assert got == sorted((b, m, a) for b, m, a, _ in rows)
