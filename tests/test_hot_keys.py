"""Joins on keys that can hold a large share of all rows get plans that adaptive execution can split."""

import contextlib
import io
import random
import re

import pytest
from pyspark.sql import functions as F

from campaignlens.operators.firsts import group_counts
from campaignlens.operators.neighbors import burst_flags, lone_ids, neighbor_times
from campaignlens.plans import filings
from campaignlens.plans.base import with_completion
from campaignlens.sources import schemas
from campaignlens.sources.tables import CampaignTables


@pytest.fixture
def shuffled_joins(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def splittable_joins(df):
    """For the sort-merge joins of a plan, top down: whether both sides are sorted straight from a shuffle."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    lines = [(len(m[1]), m[2]) for m in (re.match(r"([\s:+-]*)(.*)", line) for line in out.getvalue().splitlines()) if m[2]]
    found = []
    for i, (depth, node) in enumerate(lines):
        if node.startswith("SortMergeJoin"):
            sides = [j for j in range(i + 1, len(lines)) if lines[j][0] == depth + 3]
            ends = [j for j in range(i + 1, len(lines)) if lines[j][0] <= depth]
            sides = [j for j in sides if not ends or j < ends[0]]
            found.append(all(lines[j][1].startswith("Sort ") and lines[j + 1][1].startswith("Exchange") for j in sides))
    return found


def test_counts_of_a_hot_group_join_from_shuffles(spark, shuffled_joins):
    rows = spark.range(100).select("id", (F.col("id") % 3).alias("k"), F.lit("a").alias("address"))
    assert splittable_joins(group_counts(rows, ["k", "address"], "n")) == [True]


def test_neighbours_of_a_hot_second_join_from_shuffles(spark, shuffled_joins):
    rows = spark.range(100).select("id", F.lit(1).alias("k"), (F.col("id") % 7).alias("t"))
    assert splittable_joins(neighbor_times(rows, ["k"], "t", "id"))[0]


def test_tasks_without_a_survey_are_spread(spark, shuffled_joins):
    tasks = spark.range(1000).select("id", F.when(F.col("id") < 10, F.col("id") + 500).alias("research_apply_id"))
    rates = spark.createDataFrame([(505, 0.5), (700, 0.7)], "research_apply_id long, completion double")
    joined = with_completion(tasks, rates)
    assert joined.where("completion is not null").select("id", "completion").collect() == [(5, 0.5)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        used = joined.where("research_apply_id is null").groupBy(F.spark_partition_id()).count().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert used > 1


def test_filing_rules_shuffle_whole_filings_twice_at_most(spark, shuffled_joins):
    schema = schemas.RAW["filings"]
    rows = spark.createDataFrame([tuple(None for _ in schema)], schema)
    tables = CampaignTables(spark, "", {"filings": rows})
    for rules in (filings.valid_filings, filings.audited_filings):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            rules(tables).explain("formatted")
        shuffled = re.findall(r"\(\d+\) Exchange\s+Input \[\d+\]: \[(.*?)\]\n", out.getvalue())
        assert 1 <= sum("name#" in columns for columns in shuffled) <= 2


def test_lone_ids_are_the_rows_outside_bursts(spark):
    draw = random.Random(4)
    rows = [(i, draw.choice("ab"), draw.randrange(6000)) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, k string, t long")
    calm = {r.id for r in burst_flags(df, ["k"], "t", "id", 60).where("burst_ok").collect()}
    assert 0 < len(calm) < len(rows)
    assert {r.id for r in lone_ids(df, ["k"], "t", "id", 60).collect()} == calm
