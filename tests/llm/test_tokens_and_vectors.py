"""Piece encoding, token alignment and whitening against plain versions, on made-up rows."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from campaignlens.llm import sentence_pieces, token_alignment, whitening
from campaignlens.llm.bpe import byte_letters

TEXTS = [
    None, "", " ", "▁", "  two  spaces \n\n end ", "the naïve façade, isn't it?", "日本語のテキスト 😀 。。。", "a" * 3000, " lead", "tail ",
    "-" * 1500 + "=" * 1501, "stop <|endoftext|> <s> </s> <0x41> here", "tab\tand\r\nlines\n \n x", "word " * 4000, "A\x00B\x1c\x85　b",
    "the cat and the dog", "the cat and the dog", "piece▁mark", "的一是不了人" * 2000, " " * 999 + "x",
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def pieces(paths):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=paths[1])


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(k, text, "clash", 1) for k, text in enumerate(TEXTS)] + [(5, TEXTS[5], "clash", 1)]  # one row repeated
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_a int").repartition(3)


def test_piece_round_trip_equals_the_library(texts, paths, pieces):
    rows = sentence_pieces.encode_documents(texts, paths[1]).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(len(TEXTS)), 5])
    for row in rows:
        ids = pieces.encode(TEXTS[row.doc_id] or "")
        assert (row.ids, row.decoded) == (ids, pieces.decode(ids))
    assert sentence_pieces.encode_documents(texts.where("false"), paths[1]).count() == 0


def test_backtracking_equals_the_library_on_random_texts(paths, pieces):
    with open(paths[1], "rb") as file:
        model = sentence_pieces.PieceModel(file.read())
    encoder = sentence_pieces.BacktrackingEncoder(model)
    draw = random.Random(4)
    parts = [*"abcdehinorst   \n\t▁éﬁ日本的0_-=<>\x00😀", "the", "ing", "    "]
    for _ in range(6000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(50)))
        assert encoder.encode(text) == pieces.encode(text), text
        ids = [draw.choice([1, 2, 259, draw.randrange(3, 259), draw.randrange(259, 32000)]) for _ in range(draw.randrange(8))]
        assert sentence_pieces.decode(model, ids) == pieces.decode(ids), ids


def plain_alignment(texts, tokenizer, pieces):
    """Groups and links by walking along both sequences; counts by looking at every document."""
    from tokenizers import Tokenizer

    bytewise = Tokenizer.from_file(tokenizer)
    bytewise.encode_special_tokens = True
    letters = byte_letters()
    spelled = []
    for text in texts:
        a = bytewise.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text or "")
        data_a = [bytes(letters[c] for c in bytewise.id_to_token(i)) for i in a]
        data_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(pieces.id_to_piece, b))]
        same = text and b"".join(data_a) == b"".join(data_b) == f" {text}".encode()
        spelled.append((a, b, np.cumsum([*map(len, data_a)]), np.cumsum([*map(len, data_b)])) if same else ([], [], [], []))
    linked, rows = [], []
    for a, b, ends_a, ends_b in spelled:
        links, groups, i, j = [], [([], [])] if len(a) else [], 0, 0
        while i < len(a):
            links.append((a[i], b[j]))
            for side, token, at in ((0, a, i), (1, b, j)):
                if not groups[-1][side] or groups[-1][side][-1] != at:
                    groups[-1][side].append(at)
            step_a, step_b = ends_a[i] <= ends_b[j], ends_b[j] <= ends_a[i]
            i, j = i + step_a, j + step_b
            if step_a and step_b and i < len(a):
                groups.append(([], []))
        linked.append(links)
        text = ";".join(",".join(str(a[k]) for k in x) + "|" + ",".join(str(b[k]) for k in y) for x, y in groups)
        rows.append((len(a), len(b), len(groups), len(links), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    held = collections.Counter(pair for links in linked for pair in set(links))
    most = collections.Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    return [(*row[:4], sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links), row[4]) for row, links in zip(rows, linked)]


def test_alignment_equals_a_plain_walk(texts, paths, pieces, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 20_000)
    order = [*range(len(TEXTS)), 5]
    expected = plain_alignment([TEXTS[k] for k in order], paths[0], pieces)
    found = token_alignment.align_documents(texts, *paths).collect()
    assert collections.Counter(map(tuple, found)) == collections.Counter((k, *row) for k, row in zip(order, expected))
    assert token_alignment.align_documents(texts.where("false"), *paths).count() == 0


def test_groups_of_random_divisions():
    draw = random.Random(2)
    for _ in range(300):
        size = draw.randrange(1, 40)
        ends = [np.array(sorted({size, *(draw.randrange(1, size + 1) for _ in range(draw.randrange(size + 1)))})) for _ in range(2)]
        shared = np.intersect1d(*ends)
        for own, labels in zip(ends, token_alignment.group_ends(*ends)):
            assert np.array_equal(np.unique(labels, return_inverse=True)[1], np.searchsorted(shared, own))


def test_cross_products_equal_plain_sums():
    draw = np.random.default_rng(3)
    for low, high, rows in ((-5, 5, 1), (10**5, 10**5 + 9, 130), (-(1 << 40), 1 << 40, 65), (7, 8, 64)):
        data = draw.integers(low, high, (rows, 5))
        sums, products = whitening.cross_products(data)
        exact = data.astype(object)
        assert sums == exact.sum(axis=0).tolist()
        assert all(products[i][j] == (exact[:, i] * exact[:, j]).sum() for i in range(5) for j in range(i, 5))


def test_whitening_equals_a_plain_version(spark):
    draw = np.random.default_rng(8)
    data = (draw.standard_normal((700, 12)) * np.arange(1, 13) + 50).astype(np.float32).tolist()
    odd = [None, [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] * 12]
    rows = [(k, v, "clash") for k, v in enumerate(data + odd)] + [(0, data[0], "clash")]  # one row repeated
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").repartition(4)
    found = whitening.whiten(table).collect()
    x = np.floor(1024 * np.array(data + [data[0]], float)).astype(np.int64)
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ directions / np.sqrt(variances))[:, ::-1]
    assert len(found) == 8 * n
    for row in found:
        assert abs(abs(row.whitened) - abs(expected[row.vec_id, row.component - 1])) < 1e-9
        assert row.n == n and row.deviation == ((n * x[row.vec_id].astype(object) - total) ** 2).sum()
        assert abs(row.explained - variances[-row.component] / variances.sum()) < 1e-9 and row.identity_error < 1e-9


def test_whitening_of_few_or_far_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    single = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])], schema)).collect()
    assert [(r.component, r.whitened, r.deviation) for r in single] == [(1, None, 0), (2, None, 0)]
    far = spark.createDataFrame([(1, [1e11, 0.0]), (2, [-1e11]), (3, [5.0, 1e-9])], schema)  # of unlike lengths
    rows = whitening.whiten(far).where(F.col("component") == 1).orderBy("vec_id").collect()
    assert [r.deviation for r in rows[:1]] == [(3 * 1024 * 10**11 - 5 * 1024) ** 2] and abs(rows[0].whitened + rows[1].whitened) < 1e-6
