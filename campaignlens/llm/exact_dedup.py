"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed size. Distinct blocks are sorted and numbered, so
equal blocks get equal names and different blocks different ones. Names of adjacent blocks
are then paired and the distinct pairs numbered in turn, until a document has one name.
Two documents are equal exactly when their block counts and final names are: no digest
decides equality.

Only distinct blocks are shuffled as text (each task sends a block once, however many
documents repeat it). Blocks meet their names through a 64-bit hash; should two different
blocks share a hash, those blocks alone are named and matched by their full content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.storage import materialize

BLOCK_BYTES = 16_384
TEXTS_AT_ONCE = 512


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            rows: dict[str, list] = {name: [] for name in ("row", "doc_id", "sha256", "blocks", "position", "block")}
            ids = zip(part.column(1).to_pylist(), part.column(2).to_pylist())
            for (row, doc), text in zip(ids, part.column(0).cast(pa.binary()).to_pylist()):
                text = (text or b"").lower()  # of bytes: A-Z only
                count = max(1, -(-len(text) // BLOCK_BYTES))
                rows["row"] += [row] * count
                rows["doc_id"] += [doc] * count
                rows["sha256"] += [hashlib.sha256(text).hexdigest()] + [None] * (count - 1)
                rows["blocks"] += [count] * count
                rows["position"] += range(count)
                rows["block"] += [text[k * BLOCK_BYTES : (k + 1) * BLOCK_BYTES] for k in range(count)]
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(v, t) for v, t in zip(rows.values(), kinds)], list(rows))


def _number(distinct: DataFrame, *order: str | Column) -> DataFrame:
    """Add ``name``: distinct rows are sorted within their partition and numbered across all."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(blocks: DataFrame) -> DataFrame:
    """``blocks`` with the name of each block in place of its bytes."""
    hashed = blocks.withColumn("hash", F.xxhash64("block"))
    distinct = _number(hashed.select("hash", "block").distinct(), "hash", "block")
    by_hash = materialize(distinct.select("hash", "name"), "block-names").groupBy("hash")
    by_hash = materialize(by_hash.agg(F.min("name").alias("name"), F.count("*").alias("contents")), "hash-names")
    named = hashed.drop("block").join(by_hash.where("contents = 1").drop("contents"), "hash")
    clashing = by_hash.where("contents > 1").select("hash")
    if clashing.isEmpty():
        return named.drop("hash")
    apart = hashed.join(F.broadcast(clashing), "hash")  # different blocks with one 64-bit hash: next to none
    names = materialize(_number(apart.select("hash", "block").distinct(), "hash", "block"), "clashing-names")
    apart = apart.join(names.withColumn("name", -1 - F.col("name")), ["hash", "block"]).drop("block")
    return named.unionByName(apart).drop("hash")


def exact_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group rows whose whole texts are identical after lower-casing A-Z.

    Null counts as the empty text, and all empty texts are one group. Returns one row per
    input row: ``doc_id``, ``keep_id`` (largest id of the group), ``group_size``, ``kept``
    and ``text_sha256`` of the lower-cased text. When the largest id itself is repeated
    within a group, one of its rows is kept. Other columns are ignored.
    """
    rows = docs.select(
        F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id")
    )
    cut = rows.mapInArrow(_cut, "row long, doc_id long, sha256 string, blocks long, position long, block binary")
    named = materialize(_name_blocks(cut), "named-blocks")
    heads = named.where("position = 0").select("row", "doc_id", "sha256", "blocks", "name")

    left = named.where("blocks > 1").select("row", "blocks", "position", "name")
    longest = left.agg(F.max("blocks")).first()[0] or 1
    while longest > 1:
        pairs = left.groupBy("row", "blocks", F.expr("position div 2").alias("position")).agg(
            F.max(F.when(F.col("position") % 2 == 0, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(F.col("position") % 2 == 1, F.col("name"))), F.lit(-1 << 63)).alias("second"),
        )
        pairs = materialize(pairs, "name-pairs")
        names = materialize(_number(pairs.select("first", "second").distinct(), "first", "second"), "pair-names")
        left = pairs.join(names, ["first", "second"]).select("row", "blocks", "position", "name")
        longest = -(-longest // 2)
    whole = heads.where("blocks = 1").unionByName(heads.where("blocks > 1").drop("name").join(left.select("row", "name"), "row"))
    whole = materialize(whole, "document-names")

    groups = whole.groupBy("blocks", "name").agg(
        F.max(F.struct(F.col("doc_id").alias("id"), F.col("row").alias("at"))).alias("keep"), F.count("*").alias("group_size")
    )
    return whole.join(materialize(groups, "text-groups"), ["blocks", "name"]).select(
        "doc_id",
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.at")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of equal texts, all columns unchanged.

    Rows that repeat both an id and a text are one document. Different texts under one id
    are judged apart.
    """
    decided = materialize(exact_duplicate_groups(docs, id_col, text_col), "exact-decisions")
    dropped = decided.groupBy("doc_id").agg(F.max("kept").alias("any"), F.count("*").alias("rows"))
    dropped = materialize(dropped, "exact-drops")
    once = docs.join(dropped.where("not any").select(F.col("doc_id").alias(id_col)), id_col, "left_anti").select(docs.columns)
    repeated = dropped.where("any and rows > 1").select(F.col("doc_id").alias(id_col))
    if repeated.isEmpty():
        return once
    # Ids with several rows: settle each row by its own text.
    keys = decided.where("kept").select(F.col("doc_id").alias(id_col), F.col("text_sha256").alias("_kept_text"))
    rows = once.join(repeated, id_col, "left_semi").dropDuplicates([id_col, text_col])
    lowered = F.translate(F.coalesce(F.col(text_col), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = rows.withColumn("_kept_text", F.sha2(lowered, 256)).dropDuplicates([id_col, "_kept_text"])
    rows = rows.join(keys, [id_col, "_kept_text"], "left_semi").select(docs.columns)
    return once.join(repeated, id_col, "left_anti").select(docs.columns).unionByName(rows)
