"""Documents as compressed token ids: a store of independently readable, checksummed blocks.

The store is a Parquet folder with one row per block, so writes are atomic per task and any
Spark reader can skip to a block. Documents follow each other in ascending id order; their
ids form one stream per range of documents (``shard``), cut into blocks of ``BLOCK_IDS`` ids.

A row holds ``shard``, ``block`` (number within the shard), ``n_ids``, ``first`` (number
within the shard of the first document in the block), ``doc_ids`` and ``doc_sizes`` (the
documents in the block and how many of their ids it holds), ``left`` (ids of the last document
that later blocks hold), ``crc32`` of the block's ids as little-endian 32-bit integers, and
``payload``, the ids coded by ``range_coder``.
"""

from __future__ import annotations

import string
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.bpe import byte_letters, read_tokenizer
from campaignlens.llm.pieces import PIECE, RUN_OF_SPACES, WordIds
from campaignlens.llm.range_coder import BLOCK_IDS, decode_blocks, encode_blocks

LANES = 2048  # blocks coded side by side
LETTERS_AND_SPACE = frozenset(string.ascii_letters + " ")
ROW = pa.schema(
    {
        "shard": pa.int64(), "block": pa.int64(), "n_ids": pa.int64(), "first": pa.int64(), "doc_ids": pa.list_(pa.int64()),
        "doc_sizes": pa.list_(pa.int64()), "left": pa.int64(), "crc32": pa.int64(), "payload": pa.binary(),
    }
)
ROW_DDL = (
    "shard long, block long, n_ids long, first long, doc_ids array<long>, doc_sizes array<long>, left long, crc32 long, "
    "payload binary"
)


@lru_cache(maxsize=1)  # one per worker process: its memory of pieces serves one task after another
def library_encoder(content: str) -> Callable[[str], np.ndarray]:
    """The tokenizers library's ids of a text, each distinct word and piece of a word encoded once."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    letters = {byte: letter for letter, byte in byte_letters().items()}
    model = tokenizer.model

    def encode_new(word: str) -> bytes:
        pieces = [word] if word.isascii() and word[1:].isalpha() and word[0] in LETTERS_AND_SPACE else PIECE.findall(word)
        if len(pieces) > 1:
            return b"".join(map(known.__getitem__, pieces))
        tokens = model.tokenize(word.encode().decode("latin-1").translate(letters))
        return array("i", [t.id for t in tokens]).tobytes()

    known = WordIds(encode_new, limit=800_000)

    def encode(text: str) -> np.ndarray:
        if any(token in text for token in special):
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
        # Each word with the space before it.
        whole = "\0" in text or RUN_OF_SPACES.search(text)
        words = PIECE.findall(text) if whole else text.replace(" ", "\0 ").split("\0")
        return np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)

    return encode


class _Stream:
    """The ids of one shard on their way into blocks."""

    def __init__(self, shard: int):
        self.shard, self.block, self.document = shard, 0, 0
        self.ids: list[np.ndarray] = []
        self.docs: list[tuple[int, int, int]] = []  # number in the shard, id, ids not yet in a block
        self.waiting = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.ids.append(ids)
        self.docs.append((self.document, doc_id, len(ids)))
        self.document += 1
        self.waiting += len(ids)

    def rows(self, last: bool = False) -> pa.RecordBatch:
        """All full blocks and, at the end, the rest."""
        stream = np.concatenate(self.ids) if self.ids else np.empty(0, np.int32)
        end = len(stream) if last else len(stream) // BLOCK_IDS * BLOCK_IDS
        blocks = [stream[at : min(at + BLOCK_IDS, end)] for at in range(0, end, BLOCK_IDS)]
        rows, docs, k = [], self.docs, 0
        for ids, payload in zip(blocks, encode_blocks(blocks)):
            held, room = [], len(ids)
            while room:
                number, doc_id, left = docs[k]
                size = min(left, room)
                held.append((number, doc_id, size))
                room -= size
                docs[k] = (number, doc_id, left - size)
                k += left == size
            rows.append(
                {
                    "shard": self.shard, "block": self.block, "n_ids": len(ids), "first": held[0][0],
                    "doc_ids": [d for _, d, _ in held], "doc_sizes": [s for _, _, s in held], "left": left - size,
                    "crc32": zlib.crc32(ids.astype("<u4").tobytes()), "payload": payload,
                }
            )
            self.block += 1
        self.ids, self.docs, self.waiting = [stream[end:]], docs[k:], len(stream) - end
        return pa.RecordBatch.from_pylist(rows, ROW)


def write_tokens(
    docs: DataFrame, tokenizer: str, path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, append ``end_id`` to each, and write the ids to a new store at ``path``.

    Null counts as the empty text, of which only ``end_id`` is stored. Rows repeating an id
    are stored one after the other. Other columns are ignored; no documents make an empty store.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer(docs.sparkSession, tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, stream = library_encoder(content.value), _Stream(TaskContext.get().partitionId())
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                stream.add(doc_id, np.append(encode(text.as_py() or ""), np.int32(end_id)))
                if stream.waiting >= LANES * BLOCK_IDS:
                    yield stream.rows()
        yield stream.rows(last=True)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, ROW_DDL).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray]]:
    """Stored rows with their ids, checked against the block's checksum."""
    for batch in batches:
        for at in range(0, batch.num_rows, LANES):
            rows = batch.slice(at, LANES).to_pylist()
            for row, ids in zip(rows, decode_blocks([r["payload"] for r in rows], [r["n_ids"] for r in rows])):
                if zlib.crc32(ids.astype("<u4").tobytes()) != row["crc32"]:
                    raise ValueError(f"block {row['block']} of shard {row['shard']} is damaged")
                yield row, ids


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents in pieces, one per block that holds some of their ids.

    Returns ``shard``, ``number`` (of the document within the shard), ``doc_id``, ``at``
    (of the piece's first id within the shard) and ``ids``.
    """

    def run(batches):
        for row, ids in _read(batches):
            ends = np.cumsum(row["doc_sizes"])
            starts = ends - row["doc_sizes"]
            count = len(ends)
            yield pa.record_batch(
                [
                    pa.array([row["shard"]] * count), pa.array(range(row["first"], row["first"] + count), pa.int64()),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["block"] * BLOCK_IDS + starts),
                    pa.array([ids[a:b] for a, b in zip(starts, ends)], pa.list_(pa.int32())),
                ],
                ["shard", "number", "doc_id", "at", "ids"],
            )

    return spark.read.parquet(path).mapInArrow(run, "shard long, number long, doc_id long, at long, ids array<int>")


def _product(a: int, b: int) -> int:
    """Product modulo the polynomial of CRC-32, whose lowest power stands in the highest bit."""
    product = 0
    while a:
        if a >> 31:
            product ^= b
        a = a << 1 & 0xFFFFFFFF
        b = b >> 1 ^ (0xEDB88320 if b & 1 else 0)
    return product


@lru_cache(maxsize=64)
def _shift(doublings: int) -> int:
    """What moves a checksum on by ``2 ** doublings`` bytes."""
    return _product(_shift(doublings - 1), _shift(doublings - 1)) if doublings else 1 << 23


def crc32_share(crc: int, after: int) -> int:
    """What a part with checksum ``crc`` adds to the checksum of data with ``after`` more bytes behind it.

    The checksum of the whole is the exclusive or of the shares of its parts.
    """
    for doublings in range(after.bit_length()):
        if after >> doublings & 1:
            crc = _product(_shift(doublings), crc)
    return crc


def document_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Place, length and checksum of every stored document, computed from the decoded ids.

    Returns ``doc_id``, ``start`` (number of ids stored before the document), ``n_tokens`` and
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers).
    """

    def run(batches):
        for row, ids in _read(batches):
            data = memoryview(ids.astype("<u4").tobytes())
            ends = np.cumsum(row["doc_sizes"])
            starts = ends - row["doc_sizes"]
            checksums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts, ends)]
            checksums[-1] = crc32_share(checksums[-1], 4 * row["left"])  # only the last document can go on
            yield pa.record_batch(
                [
                    pa.array([row["shard"]] * len(ends)), pa.array(range(row["first"], row["first"] + len(ends)), pa.int64()),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["block"] * BLOCK_IDS + starts),
                    pa.array(row["doc_sizes"], pa.int64()), pa.array(checksums, pa.int64()),
                ],
                ["shard", "number", "doc_id", "at", "n_tokens", "ids_crc32"],
            )

    stored = spark.read.parquet(path)
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.select("shard", F.expr("sum(n) over (order by shard) - n").alias("before"))  # one row per written file
    parts = stored.mapInArrow(run, "shard long, number long, doc_id long, at long, n_tokens long, ids_crc32 long")
    whole = parts.groupBy("shard", "number", "doc_id").agg(
        F.min("at").alias("at"), F.sum("n_tokens").alias("n_tokens"), F.bit_xor("ids_crc32").alias("ids_crc32")
    )
    return whole.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )
