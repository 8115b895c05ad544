"""Hand-worked cases for the sequence operators and column rules, each with odd rows."""

import base64
import datetime as dt

import pytest
from pyspark.sql import functions as F

from campaignlens.functions import columns as C
from campaignlens.operators.cooldown import cooldown_cascade, cooldown_flags, cooldown_keep
from campaignlens.operators.firsts import first_ids, flag_first, group_counts, nth_in_group
from campaignlens.operators.neighbors import burst_filter, burst_flags, run_ids
from campaignlens.plans.base import campaign_filings
from campaignlens.plans.filings import disguised_repeat_filings
from campaignlens.sources.tables import CampaignTables

D0 = dt.date(2019, 9, 1)


def day_rows(spark, days, key="k"):
    """(id, key, day) rows; ``days`` are offsets from D0 or None."""
    data = [(i + 1, key, None if d is None else D0 + dt.timedelta(days=d)) for i, d in enumerate(days)]
    return spark.createDataFrame(data, "id long, k string, day date")


def flags(spark, df, gap=100):
    out = cooldown_flags(df, ["k"], F.unix_date("day"), [], "id", gap, 1, "keep", "gap")
    return {r.id: (r.keep, r.gap) for r in out.collect()}


def test_cooldown_measures_from_last_kept_row(spark):
    got = flags(spark, day_rows(spark, [0, 60, 120, 180, 240]))
    assert got == {1: (True, None), 2: (False, 60), 3: (True, 120), 4: (False, 60), 5: (True, 120)}


def test_cooldown_boundary_is_inclusive(spark):
    got = flags(spark, day_rows(spark, [0, 99, 100, 199, 200]))
    assert [i for i, (k, _) in sorted(got.items()) if k] == [1, 3, 5]


def test_cooldown_ties_keep_first_row_only(spark):
    got = flags(spark, day_rows(spark, [0, 0, 100, 100]))
    assert got == {1: (True, None), 2: (False, 0), 3: (True, 100), 4: (False, 0)}


def test_cooldown_null_times(spark):
    one = day_rows(spark, [0, None], "a")
    other = day_rows(spark, [None, None], "b").withColumn("id", F.col("id") + 10)
    got = flags(spark, one.unionByName(other))
    assert got == {1: (True, None), 2: (False, None), 11: (True, None), 12: (False, None)}


def test_cooldown_null_key_gets_null_verdict(spark):
    df = spark.createDataFrame([(1, None, D0), (2, "k", D0)], "id long, k string, day date")
    got = flags(spark, df)
    assert got == {1: (None, None), 2: (True, None)}


def test_keep_mode_equals_flag_mode(spark):
    days = [0, 5, 100, 101, 150, 230, 231, 400, None]
    df = day_rows(spark, days)
    kept = {r.id for r in cooldown_keep(df, ["k"], F.unix_date("day"), [], "id", 100).collect()}
    assert kept == {i for i, (k, _) in flags(spark, df).items() if k}


def test_cascade_and_audit_differ(spark):
    # Four applications of one bank: (day, phone, national id).
    rows = [(1, 0, "p1", "i1"), (2, 50, "p1", "i2"), (3, 120, "p2", "i2"), (4, 160, "p3", "i2")]
    df = spark.createDataFrame(
        [(i, D0 + dt.timedelta(days=d), p, n, 1) for i, d, p, n in rows],
        "id long, day date, phone string, nid string, bank long",
    )
    t = F.unix_date("day")
    cascade = cooldown_cascade(df, [["phone", "bank"], ["nid", "bank"]], t, [], "id", 100)
    assert sorted(r.id for r in cascade.collect()) == [1, 3]
    a = cooldown_flags(df, ["phone", "bank"], t, [], "id", 100, 1, "pk", "pg")
    a = cooldown_flags(a, ["nid", "bank"], t, [], "id", 100, 1, "ik", "ig")
    assert sorted(r.id for r in a.where("pk and ik").collect()) == [1, 4]


def test_survey_cooldown_counts_whole_elapsed_days(spark):
    first = dt.datetime(2019, 9, 20, 23, 0, 0)
    later = dt.datetime(2019, 12, 29, 1, 0, 0)  # 99 days and 2 hours later
    df = spark.createDataFrame([(1, "k", first), (2, "k", later)], "id long, k string, t timestamp_ntz")
    out = cooldown_flags(df, ["k"], C.epoch_seconds("t"), [], "id", 100 * 86400, 86400, "keep", "gap")
    got = {r.id: (r.keep, r.gap) for r in out.collect()}
    assert got == {1: (True, None), 2: (False, 99)}
    dates = df.withColumn("d", F.to_date("t"))
    out = cooldown_flags(dates, ["k"], F.unix_date("d"), [], "id", 100, 1, "keep", "gap")
    assert {r.id: r.keep for r in out.collect()} == {1: True, 2: True}


def seconds_rows(spark, secs, key="c"):
    base = dt.datetime(2019, 12, 16, 23, 50, 0)
    data = [(i + 1, key, base + dt.timedelta(seconds=s)) for i, s in enumerate(secs)]
    return spark.createDataFrame(data, "id long, c string, t timestamp_ntz").withColumn("s", C.epoch_seconds("t"))


def test_burst_drops_both_neighbours_across_midnight(spark):
    df = seconds_rows(spark, [0, 180, 361, 1000, 1100, 1200, 2000])
    kept = sorted(r.id for r in burst_filter(df, ["c"], "s", "id", 180).collect())
    assert kept == [3, 7]
    prev = {r.id: r.prev_gap_seconds for r in burst_flags(df, ["c"], "s", "id", 180).collect()}
    assert prev == {1: None, 2: 180, 3: 181, 4: 639, 5: 100, 6: 100, 7: 800}


def test_burst_edges(spark):
    lone = seconds_rows(spark, [0], "a")
    pair = seconds_rows(spark, [5, 5], "b").withColumn("id", F.col("id") + 10)
    kept = sorted(r.id for r in burst_filter(lone.unionByName(pair), ["c"], "s", "id", 180).collect())
    assert kept == [1]


def test_run_ids_label_episodes_across_buckets(spark):
    df = seconds_rows(spark, [0, 100, 200, 1000, 1100, 90000, 90100])
    flagged = burst_flags(df, ["c"], "s", "id", 180)
    starts = flagged.withColumn("start", F.coalesce(F.col("prev_gap_seconds") > 180, F.lit(True)))
    runs = {r.id: r.run_id for r in run_ids(starts, ["c"], "s", "id", "start").collect()}
    assert runs == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 6}


def test_first_per_group_with_null_group_and_ties(spark):
    t = dt.datetime(2019, 10, 1)
    df = spark.createDataFrame(
        [(1, "p", t), (2, "p", t - dt.timedelta(hours=1)), (3, None, t), (4, None, t), (5, "q", None), (6, "q", t)],
        "id long, phone string, t timestamp_ntz",
    )
    assert sorted(r.id for r in first_ids(df, ["phone"], ["t"], "id").collect()) == [2, 3, 6]
    flagged = {r.id: r.first for r in flag_first(df, ["phone"], ["t"], "id", "first").collect()}
    assert flagged == {1: False, 2: True, 3: True, 4: False, 5: False, 6: True}


def test_nth_in_group_resets_each_month(spark):
    days = [dt.date(2019, 10, 30), dt.date(2019, 11, 1), dt.date(2019, 11, 5), dt.date(2019, 11, 9)]
    df = spark.createDataFrame([(i + 1, 7, d) for i, d in enumerate(days)], "id long, code long, d date").withColumn(
        "m", F.month("d")
    )
    second = [r.d for r in nth_in_group(df, ["code", "m"], ["d", "id"], 2).collect()]
    third = [r.d for r in nth_in_group(df, ["code", "m"], ["d", "id"], 3).collect()]
    assert second == [dt.date(2019, 11, 5)] and third == [dt.date(2019, 11, 9)]


def test_address_cap_counts_only_real_addresses(spark):
    rows = [("X",)] * 8 + [("Y",)] * 9 + [("undefined",), (None,)]
    df = spark.createDataFrame([(i, "c", a) for i, (a,) in enumerate(rows)], "id long, creator string, address string")
    out = group_counts(df, ["creator", "address"], "uses", C.countable_address("address"))
    ok = out.select("id", F.coalesce(F.col("uses") <= 8, F.lit(False)).alias("ok"))
    assert ok.where("ok").count() == 8 and ok.where("not ok").count() == 11


def test_column_rules(spark):
    df = spark.createDataFrame(
        [("MTM4MDAwMDAwMDE=",), ("13800000001",), ("!!",), (None,), ("MTM4MDAwMDAwMDE",), ("",), ("/w==",)],
        "v string",
    )
    got = [r.m for r in df.select(C.decode_mixed("v").alias("m")).collect()]
    assert got == ["13800000001", "13800000001", None, None, None, "", None]
    seasons = spark.createDataFrame([(s,) for s in [None, "-1", "0", "1,2,3,4,5,6,7,8,9,10,11,12",
                                                    "0,1,2,3,4,5,6,7,8,9,10,11,12", "3,4,5", ""]], "s string")
    assert [r.ok for r in seasons.select(C.season_ok("s").alias("ok")).collect()] == [
        False, False, False, False, False, True, True]


def test_credited_manager_is_not_coalesce(spark):
    df = spark.createDataFrame([(None, None, 1), (10, 2, 1), (11, None, 1)], "qrcode long, owner long, user long")
    got = [r.m for r in df.select(C.credited_manager("qrcode", "owner", "user").alias("m")).collect()]
    assert got == [1, 2, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_cut_to_seconds_is_zone_free(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2019, 12, 16, 10, 0, 0, 987000),), (dt.datetime(2019, 3, 10, 2, 30, 0, 500000),), (None,)],
            "t timestamp_ntz",
        )
        got = [r.c for r in df.select(C.cut_to_seconds("t").alias("c")).collect()]
        assert got == [dt.datetime(2019, 12, 16, 10, 0, 0), dt.datetime(2019, 3, 10, 2, 30, 0), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_id_text(spark):
    df = spark.createDataFrame([(" 12 ",), ("12.0",), ("",), ("abc",), (None,), ("1.5",)], "v string")
    assert [r.x for r in df.select(C.parse_id_text("v").alias("x")).collect()] == [12, 12, None, None, None, None]


@pytest.mark.parametrize("in_rounds", [True, False])
def test_rounds_equal_fold(spark, in_rounds):
    # A key with many times, a short one and one with null times only; ties and a null time.
    days = [0, 0, 30, 99, 100, 150, 199, 200, 260, 300, 301, 450, None]
    many = day_rows(spark, days, "hot")
    few = day_rows(spark, [5, 200], "cold").withColumn("id", F.col("id") + 100)
    untimed = day_rows(spark, [None, None], "untimed").withColumn("id", F.col("id") + 200)
    df = many.unionByName(few).unionByName(untimed)
    t = F.unix_date("day")
    flagged = cooldown_flags(df, ["k"], t, [], "id", 100, 1, "keep", "gap", in_rounds=in_rounds)
    got = {r.id: (r.keep, r.gap) for r in flagged.collect()}
    assert got == flags(spark, df)
    kept = {r.id for r in cooldown_keep(df, ["k"], t, [], "id", 100, in_rounds=in_rounds).collect()}
    assert kept == {i for i, (k, _) in got.items() if k}
    assert kept == {1, 5, 8, 10, 12, 101, 102, 201}


def test_mobile_number_of_any_spelling(spark):
    # Numbers made up for the test.
    encoded = base64.b64encode("+86 138 0000 0001".encode()).decode()
    spelled = ["13800000001", "138 0000　0001", "+8613800000001", "１３８００００００01", encoded]
    other = ["", "1380000000", "138000000012", "+86+8613800000001", "x13800000001", "MTM4", None]
    rows = spark.createDataFrame([(p,) for p in spelled + other], "phone string")
    got = [r[0] for r in rows.coalesce(1).select(C.mobile_number("phone")).collect()]
    assert got == ["13800000001"] * len(spelled) + [None] * len(other)


def test_a_number_filed_in_several_spellings_has_one_first_filing(spark, data_dir):
    tables = CampaignTables(spark, f"{data_dir}/sf0.01")
    rows = campaign_filings(tables).where("phone is not null").select(
        "filing_id", "phone", "creator", "c_time", C.mobile_number("phone").alias("number")
    ).where("number is not null").collect()
    rows.sort(key=lambda r: (r.c_time, r.filing_id))
    first, phones, expected = {}, set(), set()
    for r in rows:
        holder = first.setdefault(r.number, r)
        if r.phone not in phones and holder is not r:
            expected.add((r.filing_id, r.number, r.creator, r.c_time, holder.filing_id, holder.creator))
        phones.add(r.phone)
    got = disguised_repeat_filings(tables).collect()
    assert len(got) == len(expected) > 0 and set(map(tuple, got)) == expected
