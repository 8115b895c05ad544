"""Random inputs: the Spark operators equal a direct walk over each key's rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from campaignlens.operators.cooldown import cooldown_flags
from campaignlens.operators.neighbors import burst_flags

D0 = dt.date(2019, 9, 1)
T0 = dt.datetime(2019, 12, 16, 23, 0, 0)

keys = st.sampled_from(["a", "b", "c", None])
rows_strategy = st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(0, 400))), min_size=1, max_size=40)


def walk_cooldown(rows, gap):
    """Expected (keep, gap) per id: order by day (nulls last) then id, keep the first row
    and every row at least ``gap`` after the last kept row."""
    out = {}
    by_key = {}
    for i, (k, d) in enumerate(rows, start=1):
        if k is None:
            out[i] = (None, None)
        else:
            by_key.setdefault(k, []).append((d, i))
    for items in by_key.values():
        items.sort(key=lambda x: (x[0] is None, x[0] if x[0] is not None else 0, x[1]))
        anchor = None
        for n, (d, i) in enumerate(items):
            if n == 0:
                out[i] = (True, None)
                anchor = d
            elif d is None or anchor is None:
                out[i] = (False, None)
            else:
                keep = d - anchor >= gap
                out[i] = (keep, d - anchor)
                if keep:
                    anchor = d
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, gap=st.sampled_from([1, 30, 100]))
def test_cooldown_equals_direct_walk(spark, rows, gap):
    data = [(i, k, None if d is None else D0 + dt.timedelta(days=d)) for i, (k, d) in enumerate(rows, start=1)]
    df = spark.createDataFrame(data, "id long, k string, day date").repartition(3)
    out = cooldown_flags(df, ["k"], F.unix_date("day"), [], "id", gap, 1, "keep", "gap")
    got = {r.id: (r.keep, r.gap) for r in out.collect()}
    assert got == walk_cooldown(rows, gap)


def walk_bursts(rows, seconds):
    by_key = {}
    for i, (k, s) in enumerate(rows, start=1):
        by_key.setdefault(k, []).append((s, i))
    out = {}
    for items in by_key.values():
        items.sort()
        for n, (s, i) in enumerate(items):
            prev = s - items[n - 1][0] if n > 0 else None
            nxt = items[n + 1][0] - s if n + 1 < len(items) else None
            ok = not ((prev is not None and prev <= seconds) or (nxt is not None and nxt <= seconds))
            out[i] = (prev, ok)
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 200_000)), min_size=1, max_size=40))
def test_bursts_equal_direct_walk(spark, rows):
    data = [(i, k, T0 + dt.timedelta(seconds=s), s) for i, (k, s) in enumerate(rows, start=1)]
    df = spark.createDataFrame(data, "id long, c string, t timestamp_ntz, s long").repartition(3)
    out = burst_flags(df, ["c"], "s", "id", 180)
    got = {r.id: (r.prev_gap_seconds, r.burst_ok) for r in out.collect()}
    assert got == walk_bursts(rows, 180)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(0, 5))), min_size=1, max_size=40),
    n=st.integers(1, 4),
)
def test_first_and_nth_rows_equal_sorting(spark, rows, n):
    from campaignlens.operators.firsts import first_ids, nth_in_group

    data = [(i, k, t) for i, (k, t) in enumerate(rows, start=1)]
    df = spark.createDataFrame(data, "id long, k string, t long").repartition(3)
    groups = {}
    for i, k, t in data:
        groups.setdefault(k, []).append((t is None, t if t is not None else 0, i))
    for members in groups.values():
        members.sort()
    assert {r.id for r in first_ids(df, ["k"], ["t"], "id").collect()} == {m[0][2] for m in groups.values()}
    nth = {r.id for r in nth_in_group(df, ["k"], ["t", "id"], n).collect()}
    assert nth == {m[n - 1][2] for m in groups.values() if len(m) >= n}
