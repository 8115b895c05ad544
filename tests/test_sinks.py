"""The versioned sink: reports of one date stay apart, and delimited text reads back as written."""

import datetime as dt

import pytest

from campaignlens.config import DEFAULT
from campaignlens.plans.leaderboards import with_rank
from campaignlens.sources import sinks

DAY = dt.date(2019, 12, 22)


def test_reports_of_one_date_do_not_hide_each_other(spark, tmp_path):
    root = str(tmp_path)
    sinks.publish(spark, root, {"one": spark.range(3)}, DAY)
    sinks.publish(spark, root, {"two": spark.range(5)}, DAY)
    sinks.publish(spark, root, {"one": spark.range(4)}, DAY)
    assert sinks.read_published(spark, root, "one").count() == 4
    assert sinks.read_published(spark, root, "two").count() == 5


def test_unreadable_commits_are_an_error(spark):
    assert sinks.commits(spark, "file:/no/such/folder").count() == 0
    with pytest.raises(Exception, match="nosuchstore"):
        sinks.commits(spark, "nosuchstore://host/folder").count()


def test_csv_round_trip(spark, tmp_path):
    rows = [(1, 'a\nb "c", \\d'), (2, ""), (3, None), (4, " 保留 ")]
    sinks.publish(spark, str(tmp_path), {"r": spark.createDataFrame(rows, "id string, v string").coalesce(1)}, DAY, fmt="csv")
    back = sinks.read_published(spark, str(tmp_path), "r", "csv")
    assert sorted((int(r.id), r.v) for r in back.collect()) == rows


def test_rank_counts_ties_and_nulls(spark):
    rows = [("a", 5.0), ("a", 5.0), ("a", 1.0), (None, 7.0), (None, None), ("b", 0.0)]
    ranked = with_rank(spark.createDataFrame(rows, "bank string, points double"), ["bank"], "points", "rank")
    assert sorted(map(str, (tuple(r) for r in ranked.select("bank", "points", "rank").collect()))) == sorted(
        map(str, [("a", 5.0, 1), ("a", 5.0, 1), ("a", 1.0, 3), (None, 7.0, 1), (None, None, 2), ("b", 0.0, 1)])
    )
