"""Encoding, token storage, personal data and signatures against plain versions, on made-up texts."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from campaignlens.llm import bpe, personal_data, range_coder, storage, token_store
from campaignlens.llm.shingles import WordHashes, shingle_set, superminhash

TEXTS = [
    None, "", " ", "  two  spaces \n\n end ", "It's 42% of the naïve façade, isn't it?", "日本語のテキスト 😀", "a" * 3000,
    "-" * 1500 + "=" * 1501, "stop <|endoftext|> here", "tab\tand\r\nlines\n \n x", "word " * 4000, "A" * 20 + "\x1c\x85　b",
]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer)


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(k, text, "x") for k, text in enumerate(TEXTS)] + [(4, TEXTS[4], "y")]  # one row repeated
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_encoding_equals_the_library(texts, tokenizer, library):
    rows = bpe.encode_documents(texts, tokenizer, keep_text=True).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_streamed_pieces_equal_whole_ones(tokenizer, library):
    with open(tokenizer, encoding="utf-8") as file:
        encoder = bpe.StreamingEncoder(bpe.MergeList(file.read()))
    draw = random.Random(1)
    for parts in (["a", "b"], ["th", "e", "ing"], ["日", "本"], ["-", "="]):
        text = "".join(draw.choice(parts) for _ in range(2500))
        data = text.encode()
        cut = draw.randrange(len(data))
        pieces = bpe.PIECE.findall(text)
        if len(pieces) == 1:
            assert list(encoder.stream([data[:cut], data[cut:]])) == library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_decoder_replaces_broken_bytes(tokenizer, library):
    with open(tokenizer, encoding="utf-8") as file:
        merges = bpe.MergeList(file.read())
    ids = library.encode("né", add_special_tokens=False).ids + [merges.byte_ids[0xE6], merges.byte_ids[0x97]]
    decoder = bpe.StreamingDecoder(merges)
    assert "".join(decoder.feed([i]) for i in ids) + decoder.feed([], last=True) == library.decode(ids)


def test_range_coder_round_trip():
    draw = np.random.default_rng(5)
    blocks = [draw.integers(0, top, size) for top in (1, 3, 400, range_coder.MAX_ID + 1) for size in (1, 2, 77, 900)]
    blocks += [np.arange(500) % 9, np.full(range_coder.BLOCK_IDS, 7)]
    coded = range_coder.encode_blocks(blocks)
    for block, back in zip(blocks, range_coder.decode_blocks(coded, [len(b) for b in blocks])):
        assert np.array_equal(block, back)
    assert len(coded[-1]) < len(blocks[-1]) // 8
    with pytest.raises(ValueError):
        range_coder.encode_blocks([np.array([-1])])


def test_any_block_is_read_alone():
    draw = np.random.default_rng(6)
    blocks = [draw.zipf(1.3, size) % 50_000 for size in (range_coder.BLOCK_IDS, 2049, 64, 5)]
    for block, coded in zip(blocks, range_coder.encode_blocks(blocks)):
        assert np.array_equal(range_coder.decode_blocks([coded], [len(block)])[0], block)


def test_words_are_encoded_as_by_the_library(tokenizer, library):
    with open(tokenizer, encoding="utf-8") as file:
        encode = token_store.library_encoder(file.read())
    for text in [*TEXTS[1:], "a\0b c\0 d", " A b's c, d.\ne", "x y ", "été à l'eau", "I'll  go", "'s s 's"]:
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_checksums_of_parts_make_that_of_the_whole():
    data = random.Random(7).randbytes(5000)
    cuts = [0, 1, 1, 1200, 4999, 5000]
    whole = 0
    for start, end in zip(cuts, cuts[1:]):
        whole ^= token_store.crc32_share(zlib.crc32(data[start:end]), len(data) - end)
    assert whole == zlib.crc32(data)


def test_token_store(spark, texts, tokenizer, library):
    path = storage.run_folder(spark, "test-store")
    token_store.write_tokens(texts, tokenizer, path)
    found = sorted(token_store.document_checksums(spark, path).collect(), key=lambda r: r.start)
    at = 0
    for row in found:
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert [r.doc_id for r in found] == sorted([*range(len(TEXTS)), 4])
    assert token_store.read_tokens(spark, path).agg(F.sum(F.size("ids"))).first()[0] == at


def test_damaged_block_is_found(spark, texts, tokenizer):
    path, damaged = storage.run_folder(spark, "test-store"), storage.run_folder(spark, "test-store")
    token_store.write_tokens(texts, tokenizer, path)
    spark.read.parquet(path).withColumn("crc32", F.col("crc32") + 1).write.parquet(damaged)  # corrupted for the test
    with pytest.raises(Exception, match="is damaged"):
        token_store.document_checksums(spark, damaged).collect()


def plain_spans(text):
    """Every match of the definitions, tried at every position."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [("ip", *m.span())] if all(int(part) <= 255 for part in m[0].split(".")) else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        total = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
        found += [("card", *m.span())] if 13 <= len(digits) <= 19 and total % 10 == 0 else []
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [("phone", *m.span())] if 9 <= sum(c.isdigit() for c in m[0]) <= 15 else []
    return found


def test_base_spans_equal_plain_search():
    draw = random.Random(3)
    parts = ["1", "25", "255", "300", ".", ".", "-", " ", "+", "(", ")", "@", "a", "b%", "x.y", "@a.b", "4111 1111 1111 1111", "é"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(24)))
        assert personal_data.base_spans(text) == plain_spans(text), text


def test_personal_data_adds_secrets_and_keeps_base_spans(spark):
    # Made-up contact data and credentials.
    rows = [(k, f"mail a{k}@b.example.com token = \"{random.Random(k).getrandbits(128):032x}\" end") for k in range(30)]
    rows += [(100, None), (101, ""), (102, "nothing here"), (103, "supercalifragilisticexpialidocious-2 word")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[k].n_email == 1 and "secret:" in found[k].spans and "email:" in found[k].spans for k in range(30))
    assert {found[k].spans for k in (100, 101, 102, 103)} == {""}


def test_superminhash_estimates_similarity():
    words = WordHashes()
    base = [f"w{k}" for k in range(600)]
    sets = [shingle_set(" ".join(base).encode(), words), shingle_set(" ".join(base[:500] + ["x"] * 9).encode(), words), shingle_set(b"One two", words)]
    signatures = superminhash(sets, 512)
    true = len(np.intersect1d(sets[0], sets[1])) / len(np.union1d(sets[0], sets[1]))
    assert abs((signatures[0] == signatures[1]).mean() - true) < 0.08
    assert len(sets[2]) == 1 and (signatures[2] != signatures[0]).all()
    assert np.array_equal(shingle_set(b"ONE \t two", words), sets[2]) and not len(shingle_set(b" \n", words))
