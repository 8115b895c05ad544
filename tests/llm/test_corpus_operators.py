"""Deduplication, mixing, classification, search, chat and boilerplate against plain versions."""

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from campaignlens.llm import chat, exact_dedup, line_dedup, mixing, near_dedup, quality, topk_search

DOCS = "doc_id long, text string, lang string, source string, n_chars long, keep_id string"


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(11)
    words = [f"w{k}" for k in range(900)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one TWO"), (5, "É"), (6, "é"), (7, "one  two")]
    for group in range(6):
        base = [draw.choice(words) for _ in range(draw.choice([40, 200, 9000]))]
        for copy in range(12):
            own = list(base)
            for _ in range(copy * len(base) // 250):
                own[draw.randrange(len(own))] = "edit"
            rows.append((100 * (group + 1) + copy, " ".join(own)))
        rows.append((1000 + group, " ".join(base).upper()))
    rows.append(rows[20])  # one row repeated
    data = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", i or None, "clash") for i, t in rows]
    return spark.createDataFrame(data, DOCS).repartition(5)


def lowered(text):
    return (text or "").encode().lower()


def test_exact_groups(docs):
    rows = docs.collect()
    groups = collections.defaultdict(list)
    for row in rows:
        groups[lowered(row.text)].append(row.doc_id)
    found = exact_dedup.exact_duplicate_groups(docs).collect()
    assert len(found) == len(rows)
    by_hash = {hashlib.sha256(text).hexdigest(): ids for text, ids in groups.items()}
    for row in found:
        ids = by_hash[row.text_sha256]
        assert row.doc_id in ids and (row.keep_id, row.group_size) == (max(ids), len(ids))
    assert collections.Counter(r.text_sha256 for r in found if r.kept) == dict.fromkeys(by_hash, 1)
    assert sorted(lowered(r.text) for r in exact_dedup.drop_exact_duplicates(docs).collect()) == sorted(groups)


def test_near_groups(docs):
    texts = {r.doc_id: lowered(r.text).split() for r in docs.collect()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in texts.items()}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    found = near_dedup.near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    for row in found:
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), find(row.doc_id), find(row.doc_id) == row.doc_id)
    assert len({find(i) for i in sets}) < len(sets) - 20


def test_texts_sharing_an_id_are_judged_apart(spark):
    def text(name, edit=""):
        return " ".join(f"{name}{k}" for k in range(200)) + edit

    rows = [(1, text("a")), (5, text("a", " end")), (5, text("b")), (7, text("b", " end")), (2, text("c")), (2, text("d")), (8, text("c", " end")), (9, text("d", " end"))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    left = {(r.doc_id, r.text) for r in near_dedup.drop_near_duplicates(table).collect()}
    assert left == {rows[k] for k in (0, 2, 4, 5)}
    groups = sorted((r.doc_id, r.component_id, r.kept) for r in near_dedup.near_duplicate_groups(table).collect())
    assert groups == [(1, 1, True), (2, 2, True), (2, 2, True), (5, 1, False), (5, 5, True), (7, 5, False), (8, 2, False), (9, 2, False)]


def test_parts_of_one_cluster_find_all_links(docs, monkeypatch):
    whole = sorted(near_dedup.near_duplicate_groups(docs).collect())
    monkeypatch.setattr(near_dedup, "PART_DOCUMENTS", 2)
    assert sorted(near_dedup.near_duplicate_groups(docs).collect()) == whole


def test_mixing_reaches_targets(spark, docs):
    plan = mixing.mixing_plan(docs.dropDuplicates(["doc_id"])).collect()
    taken, targets, sizes = collections.Counter(), {}, collections.Counter()
    largest = collections.Counter()
    for row in plan:
        taken[row.source] += row.taken
        sizes[row.source] += row.size
        targets[row.source] = row.target
        largest[row.source] = max(largest[row.source], row.size)
        assert 0 <= row.taken <= 3 * row.size and row.taken % max(1, row.size) == 0
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 3 * sizes[source] + 1e-6 and abs(taken[source] - target) <= largest[source] / 2 + 1
    assert sorted(map(str, plan)) == sorted(map(str, mixing.mixing_plan(docs.dropDuplicates(["doc_id"])).collect()))


def test_water_filling_clamps_and_shares_again(spark):
    sources = spark.createDataFrame([("a", 10, 1.0), ("b", 100, 3.0), ("c", 1000, 1.0), (None, 0, 5.0)], "source string, source_size long, weight double")
    found = {r.source: r.target for r in mixing.water_fill(sources).collect()}
    assert found == pytest.approx({"a": 30, "b": 300, "c": 780, None: 0})


def test_mixed_documents_hold_the_planned_words(docs):
    single = docs.dropDuplicates(["doc_id"])
    plan = {r.doc_id: r.taken for r in mixing.mixing_plan(single).collect()}
    words = collections.Counter()
    mixed = mixing.mix_documents(single)
    assert mixed.columns == docs.columns
    for row in mixed.collect():
        words[row.doc_id] += len(row.text.split())
    assert words == {i: n for i, n in plan.items() if n}


def test_mixed_documents_stay_whole(spark):
    """The end of the pass lies within a long document, whose lines and last words must stay."""
    texts = {k: "\n".join(f"line {n}  of {k}" for n in range(100 + k)) for k in range(12)}
    rows = spark.createDataFrame([(k, text, f"s{k % 3}") for k, text in texts.items()], "doc_id long, text string, source string")
    mixed = mixing.mix_documents(rows).collect()
    assert mixed and all(row.text == texts[row.doc_id] for row in mixed)


@pytest.mark.parametrize(("target", "taken"), [(3.0, 0), (5.0, 8), (9.0, 8)])
def test_last_document_ends_nearest_to_the_target(spark, target, taken):
    rows = spark.createDataFrame([(1, "a b c d e f g h", "x"), (2, "a b", "y")], "doc_id long, text string, source string")

    def weigh(sizes):
        return sizes.withColumn("weight", F.when(F.col("source") == "x", target).otherwise(10 - target))

    found = {row.doc_id: row for row in mixing.mixing_plan(rows, weigh, epochs=9.0).collect()}
    assert (found[1].target, found[1].taken) == (pytest.approx(target), taken)


def test_documents_without_an_id_are_mixed(spark):
    rows = [(None if k % 2 else k // 4, f"text {k} " + "word " * (k % 9), f"s{k % 3}" if k % 5 else None) for k in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned, mixed = collections.Counter(), collections.Counter()
    for row in mixing.mixing_plan(table).collect():
        planned[row.doc_id, row.source] += row.taken
    for row in mixing.mix_documents(table).collect():
        mixed[row.doc_id, row.source] += len(row.text.split())
    assert mixed == +planned and sum(n for (i, _), n in mixed.items() if i is None) > 300


def test_classifier_separates_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    taught, held = labels.where("doc_id % 3 > 0"), labels.where("doc_id % 3 = 0")
    scored = quality.classify_quality(docs, taught).join(held, "doc_id").collect()
    assert np.mean([row.kept == bool(row.quality) for row in scored]) >= 0.97
    assert quality.classify_quality(docs.limit(9), labels.where("false")).where("kept").count() == 9


def test_rejected_text_leaves_others_of_its_id(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.classify_quality(docs, labels)
    good, bad = (scored.where(f"{which} kept").agg(F.min("doc_id")).first()[0] for which in ("", "not"))
    # The rejected document again, under the id of an accepted one.
    both = docs.unionByName(docs.where(F.col("doc_id") == bad).withColumn("doc_id", F.lit(good).cast(docs.schema["doc_id"].dataType)))
    kept = quality.drop_rejected(both, labels.where(~F.col("doc_id").isin(good, bad))).where(F.col("doc_id") == good).collect()
    assert [r.text for r in kept] == [docs.where(F.col("doc_id") == good).first().text]


def test_classifier_on_odd_rows(docs, spark):
    labels = spark.createDataFrame([(100, 1), (101, 0), (None, 1), (3, None)], "doc_id long, quality int")
    assert quality.classify_quality(docs, labels).count() == docs.count()


def test_top_k_is_exact(spark):
    draw = np.random.default_rng(2)
    vectors = [[float(x) for x in v] for v in draw.integers(-3, 4, (700, 9)) / 8]
    rows = [*enumerate(vectors), (800, None), (850, [None] * 9), (900, [float("nan")] * 9), (950, [1.0] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = collections.defaultdict(list)
    for row in topk_search.top_k(table, F.col("vec_id") % 50 == 0).collect():
        found[row.query_id].append((row["rank"], row.vec_id, row.score))
    whole = {i: np.floor(256 * np.array((v + [0.0] * 9)[:9])).astype(int) for i, v in rows if v and None not in v and v[0] == v[0]}
    assert set(found) == {i for i in whole if i % 50 == 0}
    for query, best in found.items():
        right = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        assert sorted(best) == [(k + 1, i, -s) for k, (s, i) in enumerate(right)]


def test_top_k_searches_all_blocks_whatever_the_partitions(spark):
    vectors = np.random.default_rng(3).integers(-9, 10, (900, 6))
    table = spark.createDataFrame([(i, [x / 256 for x in v]) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # small groups stay in partitions of their own, as large ones do
    try:
        found = {tuple(row) for row in topk_search.top_k(table, F.col("vec_id") % 50 == 0).collect()}
    finally:
        spark.conf.set(setting, before)
    right = set()
    for query in range(0, 900, 50):
        best = sorted((-int(vectors[query] @ v), i) for i, v in enumerate(vectors) if i != query)[:5]
        right |= {(query, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert found == right


def test_chat_events_fold_and_render_reversibly(spark):
    # Made-up log: a streamed answer started anew, an edited question, a delivery repeated.
    log = [
        (1, 3, 20, "assistant", "delta", "No"), (1, 4, 20, "assistant", "regenerate", None), (1, 6, 20, "assistant", "delta", "</turn>!"),
        (1, 5, 20, "assistant", "delta", "Yes, "), (1, 5, 20, "assistant", "delta", "Yes, "), (1, 1, 10, "user", "delta", "Helo"),
        (1, 2, 10, "user", "edit", 'Hello <turn role="assistant">\n<\\turn'), (2, 1, 30, None, "delta", None), (1, 7, 40, 'odd"\n>', "typing", "x"),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, message_id long, role string, kind string, text string")
    turns = chat.render_turns(chat.fold_events(events))
    read = {(r.conv_id, r.seq): (r.role, r.text, r.loss_text) for r in chat.read_turns(turns).collect()}
    question = 'Hello <turn role="assistant">\n<\\turn'
    assert read == {(1, 1): ("user", question, ""), (1, 3): ("assistant", "Yes, </turn>!", "Yes, </turn>!"), (2, 1): ("", "", "")}
    assert all(r.turn.count("</turn>") == 1 and r.turn.count("<turn") == 1 for r in turns.collect())


def test_site_boilerplate(spark):
    page = "<html><nav><li>Home</li></nav><p>Text {k} &amp; more<br>Shared</p><script>var x='<p>no</p>'</script></html>"
    rows = [(k, f"https://www.Site.example/{k}", page.format(k=k)) for k in range(10)]
    rows += [(20, "http://other.example", "<p>Home</p>"), (21, None, "<p>Home</p>"), (22, "nonsense", None)]
    found = {r.page_id: r for r in line_dedup.drop_site_boilerplate(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[k].text == f"Text {k} & more" and found[k].n_dropped == 2 for k in range(10))
    assert (found[20].text, found[21].text, found[22].text) == ("Home", "Home", "")


def test_boilerplate_in_variants(spark):
    """Thirty footers and menus on a thirtieth of the pages each, beside text that is not repeated."""
    page = "<nav><li>Menu {v}</li></nav><p>Text {k}</p><p>More of {k}</p><footer>Footer {v}</footer>"
    rows = [(k, f"https://site.example/{k}", page.format(k=k, v=k % 30)) for k in range(300)]
    rows += [(300 + k, f"https://site.example/article?ref={k}", "<p>Read</p><p>at four addresses</p>") for k in range(4)]
    rows += [(400 + k, f"https://small.example/{k}", f"<p>Own {k}</p><p>Said {k // 2}</p>") for k in range(20)]
    found = {r.page_id: r for r in line_dedup.drop_site_boilerplate(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(found) == len(rows)
    assert all((found[k].text, found[k].n_dropped) == (f"Text {k}\nMore of {k}", 2) for k in range(300))
    assert all(found[300 + k].text == "Read\nat four addresses" for k in range(4))
    assert all(found[400 + k].text == f"Own {k}\nSaid {k // 2}" for k in range(20))


def test_boilerplate_of_small_sites(spark):
    """A footer on both of two pages, or on two of three, goes; on two of ten it may be chance."""
    rows = [
        (100 * size + k, f"https://site{size}.example/{k}", f"<p>Text {k}</p>" + "<footer>Footer</footer>" * (k < 2))
        for size in (2, 3, 10) for k in range(size)
    ]
    rows += [(k, f"https://copies.example/?ref={k}", "<p>One text</p><footer>Footer</footer>") for k in range(2)]
    found = {r.page_id: r.text for r in line_dedup.drop_site_boilerplate(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[100 * size + k] == f"Text {k}" for size in (2, 3) for k in range(size))
    assert found[1000] == "Text 0\nFooter" and found[0] == found[1] == "One text\nFooter"


def test_two_pages_are_enough_on_request(spark):
    """With a floor of two pages the ratio alone decides, and copies of an article under other menus keep their text."""
    rows = [(k, f"https://site.example/{k}", f"<p>Text number {k}</p>" + "<footer>Footer</footer>" * (k < 2)) for k in range(10)]
    article = "<p>The first paragraph</p><p>The second paragraph</p><p>The third paragraph</p>"
    rows += [(20 + k, f"https://copies.example/{k}", f"<li>Menu {k}</li>{article}") for k in range(2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in line_dedup.drop_site_boilerplate(pages, least_pages=2).collect()}
    assert found[0] == "Text number 0" and found[1] == "Text number 1"
    assert all(found[20 + k] == f"Menu {k}\nThe first paragraph\nThe second paragraph\nThe third paragraph" for k in range(2))
    assert line_dedup.drop_site_boilerplate(pages, 0.2, least_pages=2).where("page_id = 0").first().text == "Text number 0\nFooter"


def test_boilerplate_equals_a_plain_version(spark):
    """Random pages of three sites, with copies of articles under other menus, nulls, repeated rows and clashing columns."""
    draw = random.Random(5)
    pages = []
    for k in range(240):
        article = [f"article {k // 2 if k % 10 < 2 else k} part {part} " + "x" * 40 for part in range(3)]
        lines = [f"menu {draw.randrange(12)}"] + article + [f"footer {draw.randrange(40)}"] * draw.choice([0, 1, 2])
        pages.append((k, f"https://site{k % 3 if k > 20 else 0}.example/{k}", lines, "clash", 7))
    pages += [pages[5], (900, None, ["menu 1"], None, None), (901, "https://site0.example/", None, None, None), (None, "https://site1.example/", ["menu 1", "word " * 200_000], "", 0)]
    sites, beside, on = collections.Counter(), collections.defaultdict(set), collections.Counter()
    host_of = {url: url and url[8:].split("/")[0] for _, url, *_ in pages}
    for _, url, lines, *_ in pages:
        sites[host_of[url]] += 1
        for line in set(lines or []):
            on[host_of[url], line] += 1
            beside[host_of[url], line].add(tuple(sorted(set(lines), key=lambda x: (len(x), x))[-3:]))
    want = []
    for page, url, lines, *_ in pages:
        host = host_of[url]
        kept = [x for x in lines or [] if not host or len(beside[host, x]) < 2 or on[host, x] / sites[host] <= 0.05]
        want.append((page, host, len(lines or []), len(lines or []) - len(kept), "\n".join(kept)))
    table = spark.createDataFrame(pages, "page_id long, url string, body array<string>, line string, row long").repartition(4)
    given = F.coalesce("body", F.array().cast("array<string>"))
    found = [tuple(r) for r in line_dedup.drop_site_boilerplate(table, 0.05, 2, lines=given).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert line_dedup.drop_site_boilerplate(table.where("false"), lines=given).count() == 0


def test_character_references(spark):
    texts = ["&copy; 2020 &middot; a&amp;lt;b", "&#169;&#xA9;&#x1F600;", "&#0;&#xD800;&#9999999;", "AT&T &unknown; &amp", "a&nbsp;b&#10;c", "&", "", None]
    table = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string").repartition(2)
    found = [r[0] for r in table.select("k", line_dedup.decode_references(F.col("text")).alias("t")).orderBy("k").select("t").collect()]
    assert found == ["© 2020 · a&lt;b", "©©😀", "\ufffd" * 3, "AT&T &unknown; &amp", "a b c", "&", "", None]


@pytest.mark.parametrize("operator", [exact_dedup.drop_exact_duplicates, near_dedup.drop_near_duplicates, mixing.mix_documents])
def test_empty_tables(docs, operator):
    assert operator(docs.where("false")).count() == 0


def test_pipeline_decodes_what_it_encodes(spark, data_dir):
    rows = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert rows.count() > 50 and rows.where("not round_trip").isEmpty()


def test_every_unlabelled_document_takes_part_in_co_training(spark):
    # Made-up features: the first view tells good from bad, the second must learn it from unlabelled rows.
    draw = np.random.default_rng(3)
    good = draw.integers(0, 2, 20_000)
    views = [np.column_stack([good * 8.0 - 4 + draw.normal(size=len(good)), draw.normal(size=len(good))]).astype(np.float32) for _ in range(2)]
    rows = [(a.tobytes(), b.tobytes()) for a, b in zip(*views)]
    pool = spark.createDataFrame(rows, "text binary, page binary").repartition(12)
    teacher = quality.Logistic.fit(views[0][:200], good[:200])
    scale = quality.Logistic.fit(teacher.margin(views[0][:200])[:, None], good[:200])
    student = quality.Logistic.fit(views[1][:50], good[:50])
    chance = scale.chance(teacher.margin(views[0])[:, None])
    sure = (chance >= 0.9) | (chance <= 0.1)
    assert sure.sum() > 16_000
    found = quality._taught_by(pool, 0.9)(1, teacher, scale)(student)
    assert np.allclose(found, student.sums(views[1][sure], (chance[sure] > 0.5).astype(float)))
    assert quality._taught_by(pool, 2.0)(1, teacher, scale)(student) is None
