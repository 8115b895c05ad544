"""Byte-pair encoding as a streaming transducer with bounded lookahead, and its inverse.

Byte-pair encoding merges the pair of the lowest rank first, wherever it stands in a piece,
so a token near the start may depend on bytes far behind it. How far is bounded by the merge
list: a merge of ``a`` and ``b`` can only be prevented from the right by an earlier merge of
``b`` with what follows, which in turn needs its own right part to form, and so on with ever
lower ranks. ``MergeList.lookahead`` is the longest such chain in bytes. Once that many bytes
behind a token are known it is final and is emitted, so a piece of any length is encoded with
a buffer of constant size.

Decoding feeds each token's bytes to an incremental UTF-8 decoder, which keeps at most three
bytes of an unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.pieces import PIECE, WordIds, WordwiseEncoder

NEVER = 1 << 60  # the rank of a pair that no merge joins


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file.

    Printable bytes stand for themselves, the others for the letters from 256 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class MergeList:
    """Vocabulary and merges of a byte-level tokenizer file, with their lookahead."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)
        letters = byte_letters()
        vocabulary = model["model"]["vocab"]
        self.pieces = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.pieces |= {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = [0] * 256
        for token, i in vocabulary.items():
            if len(token) == 1:
                self.byte_ids[letters[token]] = i
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, merge in enumerate(model["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks[vocabulary[left], vocabulary[right]] = rank
            self.merged.append(vocabulary[left + right])
        self.lookahead = self._lookahead()

    def _lookahead(self) -> int:
        """Bytes behind a token that decide whether it is final."""
        formed: dict[int, int] = {}  # bytes behind a token that decide whether it forms
        taken: dict[int, int] = {}  # bytes behind a token that decide whether a merge so far takes it
        for (left, right), rank in self.ranks.items():
            merged = self.merged[rank]
            size = len(self.pieces[right])
            need = max(formed.get(left, 0) - size, formed.get(right, 0), taken.get(right, 0))
            formed[merged] = max(formed.get(merged, 0), need)
            taken[left] = max(taken.get(left, 0), size + need)
        return max([1, *formed.values(), *taken.values()])


class StreamingEncoder:
    """Ids of a text, with at most ``window`` bytes of a piece in hand at a time."""

    def __init__(self, merges: MergeList):
        self.merges = merges
        self.window = 2 * merges.lookahead + 256
        special = "|".join(map(regex.escape, sorted(merges.special, key=len, reverse=True)))
        self.special = regex.compile(f"({special})") if special else None
        self.parts = WordIds(self._piece)
        self.words = WordwiseEncoder(self._short_text)

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the leftmost pair of the lowest rank until none is left."""
        find, merged = self.merges.ranks.get, self.merges.merged
        ids = [self.merges.byte_ids[b] for b in piece]
        ranks = [find(pair, NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) != NEVER:
            at = ranks.index(rank)
            token = ids[at] = merged[rank]
            del ids[at + 1], ranks[at]
            if at:
                ranks[at - 1] = find((ids[at - 1], token), NEVER)
            if at < len(ranks):
                ranks[at] = find((token, ids[at + 1]), NEVER)
        return ids

    def stream(self, piece: Iterable[bytes]) -> Iterator[int]:
        """Ids of one piece that arrives in parts, each as soon as no later byte can change it."""
        held = b""
        for part in piece:
            for at in range(0, len(part), self.window):
                held += part[at : at + self.window]
                if len(held) > self.window:
                    done = 0
                    for token in self._merge(held):
                        end = done + len(self.merges.pieces[token])
                        if end + self.merges.lookahead > len(held):
                            break
                        yield token
                        done = end
                    held = held[done:]
        yield from self._merge(held)

    def _short_text(self, text: str) -> tuple[int, ...]:
        ids: list[int] = []
        for part in map(self.parts.__getitem__, PIECE.findall(text)):
            ids += part
        return tuple(ids)

    def _piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        return tuple(self._merge(data) if len(data) <= self.window else self.stream([data]))

    def encode(self, text: str) -> list[int]:
        if self.special is None or not self.special.search(text):
            return self.words(text)
        ids: list[int] = []
        for part in self.special.split(text):
            ids += [self.merges.special[part]] if part in self.merges.special else self.words(part) if part else []
        return ids


class StreamingDecoder:
    """Text of ids that arrive in parts; bytes that are no UTF-8 become U+FFFD."""

    def __init__(self, merges: MergeList):
        self.pieces, self.state = merges.pieces, codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        return self.state.decode(b"".join(map(self.pieces.__getitem__, ids)), last)


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Content of a tokenizer file, from any store that Spark reads or a folder of the driver."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def encode_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", keep_text: bool = False
) -> DataFrame:
    """Encode every whole text with the byte-level tokenizer file ``tokenizer``, and decode it again.

    Returns one row per input row: ``doc_id``, ``ids`` (array of int), ``decoded`` and, with
    ``keep_text``, ``text`` as it was. Null counts as the empty text, which has no ids. Special tokens that stand
    in a text get their own id. Other columns are ignored.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                ids = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
                decoded = [StreamingDecoder(encoder.merges).feed(x, last=True) for x in ids]
                columns = [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
                columns += [part.column(1)] * keep_text
                yield pa.record_batch(columns, ["doc_id", "ids", "decoded", "text"][: len(columns)])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>, decoded string" + ", text string" * keep_text)


_ENCODERS: dict[str, StreamingEncoder] = {}


def _encoder(content: str) -> StreamingEncoder:
    """The worker process's encoder; it and its memory of words serve one task after another."""
    key = hashlib.sha256(content.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = StreamingEncoder(MergeList(content))
    return _ENCODERS[key]
