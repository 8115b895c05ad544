"""Encoding and decoding with a BPE model of the sentencepiece library, by backtracking.

Merging the best pair until none is left gives the only division of a text in which every two
neighbouring pieces are *compatible*: merged anew from their characters, the two together give
exactly these two pieces again. So the division can be searched for from left to right. An
Aho-Corasick automaton lists the pieces that start at each position; the longest one compatible
with the piece before it is taken. Where none is, the position cannot be a boundary: it is
marked in a bit field, and the search goes back one piece to try the next shorter one. Every
position fails at most once, so the time grows with the length of the text.

Characters without a piece stand alone and become their UTF-8 bytes.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from campaignlens.llm.pieces import WordIds

SPACE = "▁"  # stands for a space in pieces
NO_PIECE = float("-inf")
WORD_START = re.compile(rf"(?<=[^{SPACE}])(?={SPACE})")

codecs.register_error("replace-bytes", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """Pieces, scores and byte ids of a model file's content."""

    def __init__(self, content: bytes):
        library = SentencePieceProcessor(model_proto=content)
        probe = f"  a  b{SPACE} ﬁ "
        if library.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError("only models that keep texts as they are and put a space before them are supported")
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids: dict[int, int] = {}
        self.control: set[int] = set()  # ids without text
        self.pieces: list[bytes] = []
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.pieces.append(bytes([int(piece[3:5], 16)]))
            elif library.is_unknown(i):
                self.pieces.append(" ⁇ ".encode())
            elif library.is_control(i):
                self.control.add(i)
                self.pieces.append(b"")
            else:
                self.ids[piece], self.scores[piece] = i, library.get_score(i)
                self.pieces.append(piece.replace(SPACE, " ").encode())
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no pieces for single bytes")
        #: Whether no piece reaches from one word into the next, so that words can be encoded alone.
        self.wordwise = not any(WORD_START.search(piece) for piece in self.ids)
        self.from_byte = {i: byte for byte, i in self.byte_ids.items()}


class BacktrackingEncoder:
    """Ids of whole texts, exactly as the library encodes them."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.automaton = ahocorasick.Automaton()
        for piece in model.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        #: The longest piece that a piece begins with.
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in model.ids), None) for p in model.ids}
        self.compatible = lru_cache(1 << 18)(self._compatible)
        self.words = WordIds(self.word, before=SPACE)

    def _merge(self, text: str) -> list[str]:
        """Merge the best pair, the leftmost of equals, until none is left."""
        score = self.model.scores.get
        parts = list(text)
        scores = [score(a + b, NO_PIECE) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) != NO_PIECE:
            at = scores.index(best)
            parts[at] += parts.pop(at + 1)
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], NO_PIECE)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], NO_PIECE)
        return parts

    def _compatible(self, left: str, right: str) -> bool:
        return self._merge(left + right) == ([left, right] if left else [right])

    def _longest(self, text: str, at: int) -> Iterator[str]:
        """The longest piece at ``at``, then the longest where that one ends, and so on."""
        for last, piece in self.automaton.iter_long(text, at):
            while at + len(piece) <= last:
                yield text[at]
                at += 1
            yield piece
            at = last + 1
        yield from text[at:]

    def divide(self, text: str) -> list[str]:
        """The pieces of a text in which spaces are already replaced."""
        size = len(text)
        failed = bytearray(size // 8 + 1)  # one bit a position
        taken: list[str] = []
        at, before, longest = 0, "", self._longest(text, 0)
        piece = next(longest, None)
        while at < size:
            if piece is None:  # nothing fits behind this position, so no piece ends here
                failed[at >> 3] |= 1 << (at & 7)
                piece = taken.pop()
                at, before = at - len(piece), taken[-1] if taken else ""
            else:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and self.compatible(before, piece):
                    taken.append(piece)
                    at, before = end, piece
                    longest = longest or self._longest(text, at)
                    piece = next(longest, None)
                    continue
            piece, longest = self.shorter.get(piece), None
        return taken

    def word(self, text: str) -> tuple[int, ...]:
        """Ids of a stretch of text in which spaces are already replaced."""
        ids: list[int] = []
        for piece in self.divide(text):
            known = self.model.ids.get(piece)
            ids += [known] if known is not None else map(self.model.byte_ids.__getitem__, piece.encode())
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """Ids of a text as written; a space is put before it. The empty text has none."""
        if not text:
            return []
        if not self.model.wordwise:
            return list(self.word(SPACE + text.replace(" ", SPACE)))
        ids: list[int] = []
        words = text.replace(SPACE, " ").split(" ")
        if "" not in words:
            for part in map(self.words.__getitem__, words):
                ids += part
            return ids
        for word in WORD_START.split(SPACE + text.replace(" ", SPACE)):
            ids += self.words[word[1:]]
        return ids


def decode(model: PieceModel, ids: Iterable[int]) -> str:
    """Text of ids, without the space put before it. Bytes that are no UTF-8 become U+FFFD each."""
    ids = list(ids)
    try:
        text = b"".join(map(model.pieces.__getitem__, ids)).decode() if model.control.isdisjoint(ids) else None
    except UnicodeDecodeError:
        text = None
    if text is None:
        # A character's bytes stand in neighbouring ids; no other piece completes them.
        runs = groupby(ids, lambda i: "control" if i in model.control else i in model.from_byte)
        text = "".join(b"".join(map(model.pieces.__getitem__, run)).decode("utf-8", "replace-bytes") for _, run in runs)
    first = next((i for i in ids if model.pieces[i]), None)
    return text[1:] if text.startswith(" ") and first not in model.from_byte else text


def read_model(spark: SparkSession, path: str) -> bytes:
    """Content of a model file, from any store that Spark reads or a folder of the driver."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first().content)


_ENCODERS: dict[str, BacktrackingEncoder] = {}


def worker_encoder(content: bytes) -> BacktrackingEncoder:
    """The worker process's encoder; it and its memory of words serve one task after another."""
    key = hashlib.sha256(content).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = BacktrackingEncoder(PieceModel(content))
    return _ENCODERS[key]


def encode_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text with the model file ``model``, and decode it again.

    Returns one row per input row: ``doc_id``, ``ids`` (array of int) and ``decoded``. Null
    counts as the empty text, which has no ids. Strings of control pieces in a text are
    ordinary text. Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(read_model(spark, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(content.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                ids = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
                decoded = [decode(encoder.model, x) for x in ids]
                yield pa.record_batch(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>, decoded string")
