"""Streams over tables split into several files end equal to the batch reports.

The source tables are split into files in time order with a slice of earlier rows
(and repeats) arriving last, processed one file per micro-batch; each stream is
stopped after the first files and restarted on the same checkpoint when the last
file arrives.
"""

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from campaignlens.plans import applications, base, filings, scorecards, surveys
from campaignlens.sources.tables import CampaignTables
from campaignlens.streaming import applications as stream_apps
from campaignlens.streaming import filings as stream_filings
from campaignlens.streaming import scorecard as stream_card
from campaignlens.streaming import surveys as stream_surveys
from compare import assert_same_rows


def split_table(src, out_dir, time_col, parts=3):
    """Write ``src`` as ``parts`` files in time order, then one file of late rows: every
    tenth row of the first part again (repeats) plus the rows with a null time."""
    table = pq.read_table(src)
    order = pc.sort_indices(table, sort_keys=[(time_col, "ascending")], null_placement="at_end")
    table = table.take(order)
    n = table.num_rows
    timed = n - table[time_col].null_count
    bounds = [timed * i // parts for i in range(parts + 1)]
    os.makedirs(out_dir, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), f"{out_dir}/part-{i:03d}.parquet")
        time.sleep(0.05)
    late = table.slice(0, bounds[1]).take(list(range(0, bounds[1], 10)))
    late = pa.concat_tables([late, table.slice(timed, n - timed)])
    return late


def write_late(late, out_dir):
    pq.write_table(late, f"{out_dir}/part-999.parquet")


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def run_in_two_steps(start_stream, source_dir, late):
    start_stream().awaitTermination()
    write_late(late, source_dir)
    start_stream().awaitTermination()


def test_daily_filing_counts_stream(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-counts-")
    source = f"{work}/source"
    late = split_table(f"{odd}/filings.parquet", source, "c_date")
    run_in_two_steps(
        lambda: stream_filings.daily_filing_counts_stream(
            spark, source, f"{work}/store", f"{work}/ckpt", files_per_batch=1
        ),
        source,
        late,
    )
    got = stream_filings.stored_daily_filing_counts(spark, f"{work}/store")
    tables = CampaignTables(spark, odd)
    want = base.campaign_filings(tables).groupBy("creator", F.col("c_day").alias("day")).agg(
        F.count_distinct("filing_id").alias("filings")
    )
    assert_same_rows(got, want.columns, [tuple(r) for r in want.collect()])


def test_first_filing_per_phone_stream(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-first-")
    source = f"{work}/source"
    late = split_table(f"{odd}/filings.parquet", source, "c_date")
    run_in_two_steps(
        lambda: stream_filings.first_filing_per_phone_stream(
            spark, source, f"{work}/store", f"{work}/ckpt", files_per_batch=1
        ),
        source,
        late,
    )
    got = stream_filings.stored_first_filings(spark, f"{work}/store")
    tables = CampaignTables(spark, odd)
    flags = filings.first_filing_flags(tables).where("is_first and phone is not null").select("filing_id")
    want = base.campaign_filings(tables).join(flags, "filing_id").select("phone", "filing_id", "creator", "c_time")
    assert_same_rows(got, want.columns, [tuple(r) for r in want.collect()])


def test_application_cooldown_stream(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-cooldown-")
    source = f"{work}/source"
    late = split_table(f"{odd}/tasks.parquet", source, "loan_apply_time")
    lookups = CampaignTables(spark, odd)
    run_in_two_steps(
        lambda: stream_apps.application_cooldown_stream(
            spark, source, lookups, f"{work}/store", f"{work}/ckpt", files_per_batch=1
        ),
        source,
        late,
    )
    got = stream_apps.stored_survivors(spark, f"{work}/store")
    want = applications.surviving_applications(CampaignTables(spark, odd)).select(
        "task_id", F.col("credited_manager").alias("manager_id"), "apply_date"
    )
    assert_same_rows(got, want.columns, [tuple(r) for r in want.collect()])


def test_daily_surveys_stream(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-surveys-")
    source = f"{work}/source"
    late = split_table(f"{odd}/tasks.parquet", source, "research_over_time", parts=2)
    os.rename(f"{source}/part-000.parquet", f"{work}/early.parquet")  # the earlier half arrives last
    late = pa.concat_tables([late, pq.read_table(f"{work}/early.parquet")])
    run_in_two_steps(
        lambda: stream_surveys.daily_surveys_stream(spark, source, odd, f"{work}/store", f"{work}/ckpt", files_per_batch=1),
        source,
        late,
    )
    got = stream_surveys.stored_daily_surveys(spark, f"{work}/store")
    want = surveys.daily_surveys(CampaignTables(spark, odd))
    assert_same_rows(got, want.columns, [tuple(r) for r in want.collect()])


def test_scorecard_upsert_stream(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-card-")
    late = {}
    for table, col in (("tasks", "loan_apply_time"), ("filings", "c_date")):
        late[table] = split_table(f"{odd}/{table}.parquet", f"{work}/{table}", col, parts=2)

    def run():
        sources = {table: f"{work}/{table}" for table in late}
        stream_card.scorecard_stream(
            spark, sources, odd, f"{work}/store", f"{work}/ckpt", files_per_batch=1
        ).awaitTermination()

    run()
    for table in ("tasks", "filings"):
        write_late(late[table], f"{work}/{table}")
    run()
    got = stream_card.stored_scorecard(spark, f"{work}/store")
    want = scorecards.weekly_scorecard(CampaignTables(spark, odd))
    assert_same_rows(got, want.columns, [tuple(r) for r in want.collect()])
