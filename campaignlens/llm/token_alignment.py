"""Aligning the tokens of two tokenizers, and counting which ids stand for the same text.

Two tokens are linked when their bytes overlap; linked tokens, directly or in a chain, form a
group. Groups are found by pointer jumping: every token points to the farthest-right token that
overlaps it, and replacing each pointer by its target's own pointer doubles the distance until
all tokens of a group point to its last one. This runs on arrays that hold the tokens of many
documents at once.

How many documents hold an id pair is known only after all documents are read. Documents are
therefore stored in chunks: a chunk keeps its distinct id pairs with the number of its documents
that hold each, and for every document which of them it holds how often. The pairs of all chunks
are added up, each chunk gets the totals of its own pairs back, and its documents are summed from
those. What is shuffled are the distinct pairs of a chunk, not the links of every document.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from campaignlens.llm import bpe, sentence_pieces
from campaignlens.llm.pieces import PIECE
from campaignlens.llm.storage import materialize

CHUNK_BYTES = 8 << 20


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B, the number of the last token of its group.

    ``ends_a`` and ``ends_b`` are the rising end offsets of two divisions of the same bytes.
    Tokens are numbered A first, then B.
    """
    last_b = np.searchsorted(ends_b, ends_a)  # the token of B that holds a token's last byte
    last_a = np.searchsorted(ends_a, ends_b)
    own = len(ends_a) + np.arange(len(ends_b))
    farthest = np.concatenate([len(ends_a) + last_b, np.where(ends_a[last_a] > ends_b, last_a, own)])
    while not np.array_equal(further := farthest[farthest], farthest):
        farthest = further
    return farthest[: len(ends_a)], farthest[len(ends_a) :]


class Aligner:
    """Tokens of a byte-level BPE (A) and a sentencepiece model (B), and where they end."""

    def __init__(self, tokenizer_json: str, model: bytes):
        merges = bpe.MergeList(tokenizer_json)
        if merges.merged != sorted(merges.merged):
            raise ValueError("the tokenizer's ids do not follow the order of its merges")
        ranks = {piece: i for i, piece in merges.pieces.items() if i not in merges.special.values()}
        self.bytewise = tiktoken.Encoding("bytewise", pat_str=PIECE.pattern, mergeable_ranks=ranks, special_tokens={})
        self.piecewise = SentencePieceProcessor(model_proto=model)
        self.pieces = sentence_pieces.PieceModel(model).pieces
        self.sizes_a = np.array([len(merges.pieces.get(i, b"")) for i in range(max(merges.pieces) + 1)])
        self.sizes_b = np.array([*map(len, self.pieces)])
        self.names = max(len(self.sizes_a), len(self.sizes_b))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.names)]

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none where the bytes of either are not those of the text."""
        if text:
            spaced = " " + text
            a, b = self.bytewise.encode_to_numpy(spaced, disallowed_special=()), self.piecewise.encode(text)
            if self.bytewise.decode_bytes(a) == spaced.encode() == b"".join(map(self.pieces.__getitem__, b)):
                return a.astype(np.int64), np.array(b)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _write_groups(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> np.ndarray:
        """Places in ``written`` that spell ``a1,a2|b1;`` for all groups in order."""
        last_b = group_b == len(a) + np.arange(len(b))
        last_a = np.append(np.diff(group_a) != 0, True)[: len(a)]
        lengths = np.diff(np.flatnonzero(last_b), prepend=-1)  # tokens of B in each group
        of_a, of_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b  # the number of a token's group
        places = np.empty(len(a) + len(b), np.int64)
        places[np.arange(len(a)) + (np.cumsum(lengths) - lengths)[of_a]] = a + self.names * last_a
        places[np.arange(len(b)) + np.flatnonzero(last_a)[of_b] + 1] = b + 2 * self.names * last_b
        return places

    def align(self, texts: Sequence[str | None]) -> pa.RecordBatch:
        """One chunk (a row of ``CHUNK``) without its documents' ids."""
        tokens = [self.tokens(text) for text in texts]
        n_a, n_b = (np.array([len(pair[side]) for pair in tokens]) for side in (0, 1))
        a, b = (np.concatenate([pair[side] for pair in tokens]) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        group_a, group_b = group_ends(ends_a, ends_b)
        written = self._write_groups(a, b, group_a, group_b) if len(a) else a
        until = np.cumsum(n_a + n_b)
        groups = ["".join(map(self.written.__getitem__, written[e - n : e].tolist()))[:-1] for e, n in zip(until, n_a + n_b)]
        # The bytes between two neighbouring ends of either side are one link.
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")  # joins two sorted runs
        cuts = ends[np.append(np.diff(ends) > 0, True)[: len(ends)]]
        link_a = np.searchsorted(ends_a, cuts)
        doc_of_link = np.repeat(np.arange(len(texts)), n_a)[link_a]
        code, pairs = pd.factorize(a[link_a] << 32 | b[np.searchsorted(ends_b, cuts)])
        held, times = np.unique(doc_of_link * len(pairs) + code, return_counts=True)
        last_b = group_b == len(a) + np.arange(len(b))
        figures = {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.bincount(np.repeat(np.arange(len(texts)), n_b)[last_b], minlength=len(texts)),
            "n_links": np.bincount(doc_of_link, minlength=len(texts)),
        }
        columns = [pa.array(f, pa.int64()) for f in figures.values()]
        columns.append(pa.array([hashlib.sha256(text.encode()).hexdigest() if text else "" for text in groups], pa.string()))
        holders = np.bincount(held % max(1, len(pairs)), minlength=len(pairs))
        counted = [pa.array(column) for column in ((pairs >> 32).astype(np.int32), pairs.astype(np.int32), holders)]
        return pa.record_batch(
            {
                "chunk": pa.array([uuid.uuid4().hex]),
                "docs": _one_list(pa.StructArray.from_arrays(columns, [*figures, "groups_sha256"])),
                "pairs": _one_list(pa.StructArray.from_arrays(counted, ["a", "b", "documents"])),
                "held": pa.array([_pack(np.diff(held, prepend=0))], pa.binary()),
                "times": pa.array([_pack(times)], pa.binary()),
            }
        )


def _pack(values: np.ndarray) -> bytes:
    """Compressed small numbers, all first bytes before all second bytes and so on."""
    planes = np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view("<i8").ravel()


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


DOC = "struct<n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string>"
CHUNK = f"doc_ids array<long>, chunk string, docs array<{DOC}>, pairs array<struct<a:int,b:int,documents:long>>, held binary, times binary"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _parts(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``size`` bytes of text; a longer text is a run of its own."""
    start = held = 0
    for at, length in enumerate(pc.binary_length(batch.column(1)).to_pylist()):
        if at > start and held + (length or 0) > size:
            yield batch.slice(start, at - start)
            start, held = at, 0
        held += length or 0
    if batch.num_rows > start:
        yield batch.slice(start)


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the totals of a chunk's pairs over the links of each of its documents."""
    for batch in batches:
        for at in range(batch.num_rows):
            ids, docs, totals = (batch.column(n)[at].values for n in ("doc_ids", "docs", "totals"))
            held, times = (_unpack(batch.column(n)[at].as_py()) for n in ("held", "times"))
            per_pair = np.zeros((2, 0 if totals is None else len(totals)), np.int64)
            if per_pair.size:
                place = totals.field("place").to_numpy()
                per_pair[0, place] = totals.field("best").to_numpy(zero_copy_only=False)
                per_pair[1, place] = totals.field("total").to_numpy()
            doc, pair = np.divmod(np.cumsum(held), max(1, per_pair.shape[1]))
            ends = np.searchsorted(doc, np.arange(len(ids) + 1))
            running = np.cumsum(np.concatenate([np.zeros((2, 1), np.int64), per_pair[:, pair] * times], axis=1), axis=1)
            n_best, count_sum = np.diff(running[:, ends], axis=1)
            columns = {"doc_id": ids} | {n: docs.field(n) for n in ("n_a", "n_b", "n_groups", "n_links")}
            columns |= {"n_best": pa.array(n_best), "count_sum": pa.array(count_sum), "groups_sha256": docs.field("groups_sha256")}
            yield pa.record_batch(columns)


_ALIGNERS: dict[str, Aligner] = {}


def _worker_aligner(tokenizer_json: str, model: bytes) -> Aligner:
    key = hashlib.sha256(tokenizer_json.encode() + model).hexdigest()
    if key not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[key] = Aligner(tokenizer_json, model)
    return _ALIGNERS[key]


def align_documents(docs: DataFrame, tokenizer: str, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of every whole text, with a space before it, under two tokenizers.

    A is the byte-level tokenizer file ``tokenizer``, B the sentencepiece model file ``model``;
    strings of special tokens are ordinary text. Returns per document ``doc_id``, the numbers of
    tokens ``n_a`` and ``n_b``, of groups and of links, and over its links ``count_sum``, the
    documents of the whole table that hold the link's id pair, and ``n_best``, the links whose
    pair no other pair of the same A id exceeds. ``groups_sha256`` digests the groups as
    ``a1,a2|b1;a3|b2`` in order.

    Null and empty texts, and texts that the tokens' bytes do not spell (such as one with
    U+2581, which B reads as a space), have no tokens: zeros and an empty digest. Repeated rows
    count as documents of their own. Other columns are ignored. Needs ``spark.checkpoint.dir``.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast((bpe.read_tokenizer(spark, tokenizer), sentence_pieces.read_model(spark, model)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(*content.value)
        for part in (part for batch in batches for part in _parts(batch, CHUNK_BYTES)):
            chunk = aligner.align(part.column(1).to_pylist())
            yield pa.record_batch([_one_list(part.column(0)), *chunk.columns], ["doc_ids", *chunk.schema.names])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    chunks = materialize(texts.mapInArrow(run, CHUNK), "aligned-tokens")
    held = chunks.select("chunk", F.posexplode("pairs").alias("place", "pair")).select("chunk", "place", "pair.*")
    totals = held.groupBy("a", "b").agg(F.sum("documents").alias("total"))
    most = totals.groupBy("a").agg(F.max("total").alias("most"))
    totals = totals.join(most, "a").select("a", "b", "total", (F.col("total") == F.col("most")).alias("best"))
    own = held.join(totals, ["a", "b"]).groupBy("chunk").agg(F.collect_list(F.struct("place", "total", "best")).alias("totals"))
    return chunks.drop("pairs").join(own, "chunk", "left").mapInArrow(_finish, RESULT)
