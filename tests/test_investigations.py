"""Searches for likeness, nearness, order and dense groups against plain versions."""

import collections
import datetime as dt
import itertools
import math
import random
import tempfile

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from campaignlens import reports
from campaignlens.config import DEFAULT
from campaignlens.jobs import batch
from campaignlens.operators import asof, cores, levels, similar_text, spatial
from campaignlens.plans import collusion, distinct_applicants, places, scorecards, shifts
from campaignlens.sources import sinks
from campaignlens.sources.tables import CampaignTables
from campaignlens.streaming import busiest


def test_nearest_event_equals_a_direct_search(spark):
    draw = random.Random(1)

    def rows(count):
        return [(k, draw.choice(["a", "b", "busy", "busy", None]), draw.choice([None, *range(0, 400_000, 5_000)])) for k in range(count)]

    asked, events = rows(300), rows(120) + [(900 + k, "busy", 7_000) for k in range(40)]
    left, right = (spark.createDataFrame(r, f"{name} long, k string, t long").repartition(4) for r, name in ((asked, "id"), (events, "event")))
    for later in (False, True):
        found = {r.id: r.event for r in asof.nearest_event(left, right, "k", "t", "event", later).collect()}
        assert len(found) == len(asked)
        for i, key, time in asked:
            fits = [(t, e) for e, k, t in events if None not in (key, time, t) and k == key and (t >= time if later else t <= time)]
            best = (min(fits) if later else max(fits))[1] if fits else None
            assert found[i] == best, (later, i)


def test_neighbourhoods_across_the_date_line_and_at_a_busy_spot(spark):
    draw = random.Random(2)
    places_of = [(10.0, 50.0), (179.9999, 0.3), (-179.9999, 0.3), (33.0, 89.9999), (-120.0, 89.9999)]
    rows = [(k, "m", *draw.choice(places_of), draw.choice(["x", "y", None])) for k in range(120)]
    rows = [(i, o, x + draw.gauss(0, 3e-4), min(90.0, y + draw.gauss(0, 3e-4)), v) for i, o, x, y, v in rows]
    rows = [(i, o, (x + 180) % 360 - 180, y, v) for i, o, x, y, v in rows]
    rows += [(1000 + k, "busy", 10.0 + draw.random() * 1e-4, 50.0, f"spelling {k}") for k in range(800)] + [(5000, "busy", 10.0, 50.0, None)] * 2
    table = spark.createDataFrame(rows, "id long, owner string, longitude double, latitude double, value string").repartition(4)
    found = spatial.neighbourhoods(table, "owner", "value", 50.0).collect()
    assert len(found) == len(rows)

    def metres(a, b):
        x1, y1, x2, y2 = map(math.radians, (*a[2:4], *b[2:4]))
        half = math.sin((y1 - y2) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x1 - x2) / 2) ** 2
        return 2 * spatial.EARTH_RADIUS * math.asin(math.sqrt(half))

    by_id = {r[0]: r for r in rows}
    for row in found:
        near = [r for r in rows if r[1] == row.owner and metres(r, by_id[row.id]) <= 50]
        assert (row.nearby, row["values"]) == (len(near), len({r[4] for r in near} - {None}))


def slips(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_texts_equal_all_comparisons(spark):
    draw = random.Random(3)
    texts = sorted({"".join(draw.choice("ab路号镇") for _ in range(draw.randrange(9))) for _ in range(150)})
    table = spark.createDataFrame([(k % 2, t) for k, t in enumerate(texts)], "side int, text string")
    pairs = {t: {t[i : i + 2] for i in range(len(t) - 1)} for t in texts}
    found = {(r.text, r.other) for r in similar_text.similar_pairs(table, ["side"], "text", 0.6).collect()}
    assert found == {
        (a, b) for a, b in itertools.combinations(texts, 2)
        if texts.index(a) % 2 == texts.index(b) % 2 and pairs[a] and pairs[b] and 10 * len(pairs[a] & pairs[b]) >= 6 * len(pairs[a] | pairs[b])
    }
    records = [(a, "".join(draw.choice("xyz") for _ in range(draw.randrange(1, 5)))) for a in texts[:70] if a]
    left, right = (spark.createDataFrame(r, "a string, b string") for r in (records[:35], records[35:]))
    near = {(r.a, r.b, r.other_a, r.other_b): r.distance for r in similar_text.near_records(left, right, "a", "b").collect()}
    everything = {(*x, *y): slips(x[0], y[0]) + slips(x[1], y[1]) for x in records[:35] for y in records[35:]}
    assert near == {pair: distance for pair, distance in everything.items() if distance <= 2}


def peeled(links, least):
    while True:
        degree = collections.Counter(itertools.chain(*links))
        kept = {pair for pair in links if min(degree[n] for n in pair) >= least}
        if kept == links:
            return links
        links = kept


def test_dense_core_of_a_random_graph(spark):
    draw = random.Random(4)
    links = {tuple(sorted(draw.sample(range(60), 2))) for _ in range(150)}
    links |= set(itertools.combinations(range(100, 106), 2)) | {(k, k + 1) for k in range(200, 230)}  # a dense group and a long chain
    table = spark.createDataFrame(sorted(links), "a int, b int")
    for least in (1, 3, 5, 9):
        assert {tuple(r) for r in cores.dense_core(table, least).collect()} == peeled(links, least)


def test_collusion_cores_equal_a_plain_peeling(spark, data_dir):
    tables = CampaignTables(spark, f"{data_dir}/sf0.01")
    from campaignlens.functions import columns as C

    visits = places.visited_filings(tables).select("filing_id", "creator", C.mobile_number("mobile").alias("number"), "address").collect()
    nodes = {
        r.filing_id: [("creator", r.creator)] + [("phone", r.number)] * (r.number is not None)
        + [("address", r.address)] * (r.address not in (None, "null", "undefined"))
        for r in visits
    }
    core = peeled({pair for own in nodes.values() for pair in itertools.combinations(own, 2)}, DEFAULT.core_links)
    degree = collections.Counter(itertools.chain(*core))
    group = {n: n for n in degree}
    for _ in degree:
        changed = {n: min([group[n]] + [group[m] for pair in core if n in pair for m in pair]) for n in group} if len(degree) < 400 else group
        if changed == group:
            break
        group = changed
    first = {}
    for filing, own in sorted(nodes.items(), reverse=True):
        inside = collections.Counter(group[n] for n in own if n in group)
        first |= {label: filing for label, count in inside.items() if count > 1}
    found = {(r.kind, r.value): (r.links, r.group_id) for r in collusion.collusion_cores(tables).collect()}
    assert found == {n: (degree[n], first[group[n]]) for n in degree} and found


def cheapest(series, shortest, penalty):
    """The best division by trying all of them."""
    def cost(part):
        return sum((x - sum(part) / len(part)) ** 2 for x in part)

    days, extra, best = len(series), penalty * cost(series) / len(series), None
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, days), n) for n in range(days // shortest)):
        bounds = [0, *cuts, days]
        if all(b - a >= shortest for a, b in zip(bounds, bounds[1:])):
            total = sum(cost(series[a:b]) for a, b in zip(bounds, bounds[1:])) + extra * len(cuts)
            if best is None or best[0] - total > 1e-9 * best[0]:
                best = (total, bounds[:-1])
    return best[1]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 4, 4, 9]), min_size=4, max_size=13), st.sampled_from([0.5, 1.0, 10.0]))
def test_levels_equal_the_best_of_all_divisions(series, penalty):
    assert levels.cut_levels(np.array([series, series[::-1]], float), 2, penalty)[0] == cheapest(series, 2, penalty)


def test_activity_shifts_cover_every_day(spark, data_dir):
    tables = CampaignTables(spark, f"{data_dir}/sf0.01")
    found = collections.defaultdict(list)
    for r in shifts.activity_shifts(tables).orderBy("start_day").collect():
        found[r.manager_id].append(r)
    points = scorecards.weekly_scorecard(tables, DEFAULT.whole_campaign).groupBy("manager_id").agg(F.sum("points")).collect()
    assert set(found) == {r[0] for r in points}
    for manager, total in points:
        parts = found[manager]
        days = [(r.end_day - r.start_day).days + 1 for r in parts]
        assert sum(days) == 101 and min(days) >= 7 and parts[0].start_day == dt.date(2019, 9, 20)
        assert all(b.start_day - a.end_day == dt.timedelta(1) for a, b in zip(parts, parts[1:]))
        assert abs(sum(r.level * d for r, d in zip(parts, days)) - total) < 1e-6


def test_period_sets_answer_other_periods(spark, data_dir):
    tables = CampaignTables(spark, f"{data_dir}/sf0.01")
    sets = batch.store_applicant_sets(tables, tempfile.mkdtemp(prefix="sets-"))
    wanted = [(dt.date(2019, 9, 1), dt.date(2020, 4, 30)), (dt.date(2019, 10, 3), dt.date(2019, 10, 3)), (dt.date(2019, 10, 1), dt.date(2019, 11, 15))]
    found = {tuple(r) for r in distinct_applicants.applicants_of_periods(sets, wanted).collect()}
    raw = reports.admitted_tasks(spark, f"{data_dir}/sf0.01").select("bank_id", "apply_date", "customer_id").collect()
    people = collections.defaultdict(set)
    for first, last in wanted:
        for r in raw:
            if first <= r.apply_date <= last:
                people[r.bank_id, first, last].add(r.customer_id)
    assert found == {(*key, len(ids)) for key, ids in people.items()}


def test_roster_from_signups_writes_all_forms_once(spark, data_dir):
    tables, out = CampaignTables(spark, f"{data_dir}/sf0.01"), tempfile.mkdtemp(prefix="signups-")
    matches = batch.roster_from_signups(tables, out)
    roster, corrections = (sinks.read_published(spark, out, name) for name in ("roster", "corrections"))
    assert corrections.count() + matches.where("manager_id is not null").count() == tables.signups.count()
    typed, people = (
        [(r[0], *("".join((x or "").split()) for x in r[1:])) for r in table.select(*columns).collect()]
        for table, columns in ((tables.signups, ["id", "account", "manager_name"]), (tables.managers, ["id", "account", "user_name"]))
    )
    for row in matches.collect():
        account, name = next(form[1:] for form in typed if form[0] == row.signup_id)
        near = [(slips(account, p[1]) + slips(name, p[2]), p[0]) for p in people if account and name and p[1] and p[2]]
        near = sorted(n for n in near if n[0] == min(near)[0] <= 2)
        assert (row.distance, row.candidates) == (near[0][0] if near else None, len(near))
        assert row.manager_id == (near[0][1] if len(near) == 1 else None)
        assert row.verdict == {0: "unmatched", 1: "corrected" if near and near[0][0] else "exact"}.get(len(near), "ambiguous")
    managers = {r.manager_id for r in roster.collect()}
    assert len(managers) == roster.count() and managers <= {r.manager_id for r in matches.collect()}


def test_busiest_addresses_keep_their_bounds(spark):
    draw = random.Random(6)
    words = [f"street {int(draw.paretovariate(0.7))}" for _ in range(6000)]
    true, size = collections.Counter(words), 40
    for order in (words, sorted(words), sorted(words, key=lambda w: -true[w])):
        summary = spark.createDataFrame([], busiest.SCHEMA)
        for at in range(0, len(order), 1500):
            own = collections.Counter(order[at : at + 1500])
            counts = spark.createDataFrame([*own.items(), (None, own.total())], busiest.SCHEMA)
            summary = busiest.merge_counts(summary, counts, size)
        found = {r.address: r.uses for r in summary.collect()}
        assert found.pop(None) == len(words) and len(found) <= size
        assert all(0 <= true[w] - found.get(w, 0) <= len(words) / (size + 1) for w in true)


def test_busiest_addresses_stream_restarts_without_double_counting(spark, data_dir):
    run = tempfile.mkdtemp(prefix="busiest-")
    source = f"{data_dir}/sf0.01/filings.parque[t]"
    for _ in range(2):
        busiest.busiest_addresses_stream(spark, source, f"{run}/store", f"{run}/checkpoint").awaitTermination()
    # A lost checkpoint replays the batch; the stored summary already holds it.
    busiest.busiest_addresses_stream(spark, source, f"{run}/store", f"{run}/lost").awaitTermination()
    filings = spark.read.parquet(f"{data_dir}/sf0.01/filings.parquet").where(
        "data_source = '0' and (c_user is null or c_user <> '-1') and c_date >= '2019-09-20' and real_address not in ('null', 'undefined')"
    )
    true = {r.real_address: r["count"] for r in filings.groupBy("real_address").count().collect()}
    rows = sum(true.values())
    found = {r.address: r.uses for r in busiest.stored_busiest_addresses(spark, f"{run}/store").collect()}
    assert all(abs(true[a] - n) <= rows / 1000 and true[a] >= rows / 1000 for a, n in found.items())
    assert {a for a, n in true.items() if n > rows / 500} <= set(found)
