"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors are rounded to integers, put in an order that keeps similar ones together, and cut
into blocks of ``BLOCK`` documents. A block keeps its vectors (its forward index) and the
largest and smallest value of each component. For a query, the sum over components of what
those extremes can contribute at best bounds every score in the block. Each query visits
blocks by falling bound and stops when the bound is below its k-th score, so all remaining
blocks are proven irrelevant and the result is exact.

Blocks and queries are dealt to a grid of task groups of bounded size; each group returns at
most k rows per query, and the best of those are the answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.llm.storage import materialize

BLOCK = 64
BLOCKS_A_GROUP, QUERIES_A_GROUP = 512, 2048
NONE = np.iinfo(np.int64).min


def quantize(vector: str, scale: int = 256) -> Column:
    """Components as floor(scale * x); null when the vector or a component is null or not finite."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(values, lambda x: F.floor(x * scale).cast("long")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; components that a shorter vector lacks are 0."""
    rows = np.zeros((len(column), width), np.int64)
    for row, values in zip(rows, column.to_pylist()):
        row[: len(values)] = values
    return rows


def _likeness(width: int):
    """Number vectors by the sides of fixed random planes they lie on: similar ones get similar numbers."""
    planes = np.random.default_rng(7).standard_normal((width, 16))

    def run(batches):
        for batch in batches:
            sides = _matrix(batch.column(1), width) @ planes > 0
            yield pa.record_batch([*batch.columns, pa.array(sides @ (1 << np.arange(16)[::-1]))], ["id", "vector", "place"])

    return run


def _pack(width: int, size: int):
    """Blocks of ``size`` consecutive vectors."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                data = _matrix(part.column(1), width).tobytes()
                yield pa.record_batch([pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([data], pa.binary())], ["ids", "data"])

    return run


def _search(width: int, k: int):
    def run(blocks, queries):
        if not blocks.num_rows or not queries.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        names = [np.array(ids) for ids in blocks.column("ids").to_pylist()]
        forward = [np.frombuffer(data, np.int64).reshape(-1, width) for data in blocks.column("data").to_pylist()]
        query_ids = np.concatenate([np.array(ids) for ids in queries.column("ids").to_pylist()])
        wanted = np.concatenate([np.frombuffer(d, np.int64).reshape(-1, width) for d in queries.column("data").to_pylist()])
        largest = max(int(np.abs(wanted).max()), 1) * max(max(int(np.abs(f).max()) for f in forward), 1) * width
        kind = np.float64 if largest < 1 << 53 else np.int64  # doubles multiply faster and are exact below 2**53
        wanted, forward = wanted.astype(kind), [f.astype(kind) for f in forward]
        highest, lowest = (np.stack([pick(f, axis=0) for f in forward]) for pick in (np.max, np.min))
        bounds = np.maximum(wanted, 0) @ highest.T + np.minimum(wanted, 0) @ lowest.T
        order = np.argsort(-bounds, axis=1, kind="stable")
        scores = np.full((len(wanted), k), NONE, np.int64)
        found = np.full((len(wanted), k), np.iinfo(np.int64).max)
        rows = np.arange(len(wanted))
        for turn in range(len(forward)):
            block = order[rows, turn]
            # A score equal to the k-th can still win by its smaller id.
            active = bounds[rows, block] >= scores[rows, -1]
            rows, block = rows[active], block[active]
            if not len(rows):
                break
            by_block = np.argsort(block, kind="stable")
            for own in np.split(rows[by_block], np.flatnonzero(np.diff(block[by_block])) + 1):
                at = order[own[0], turn]
                new = (wanted[own] @ forward[at].T).astype(np.int64)
                new[names[at][None, :] == query_ids[own][:, None]] = NONE
                all_scores = np.concatenate((scores[own], new), axis=1)
                all_ids = np.concatenate((found[own], np.broadcast_to(names[at], new.shape)), axis=1)
                best = np.lexsort((all_ids, -all_scores.astype(float) if kind is np.float64 else ~all_scores), axis=1)[:, :k]
                scores[own], found[own] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
        real = scores != NONE
        return pa.table({"query_id": np.repeat(query_ids, k)[real.ravel()], "vec_id": found[real], "score": scores[real]})

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest integer inner products of every query with all other rows.

    ``is_query`` marks the rows of ``vectors`` to search for; every row but those with the
    query's own id is a candidate. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id, and a query with fewer candidates has fewer rows.
    Vectors that are null or hold a null or non-finite component take no part, nor do rows
    without an id. Components that a shorter vector lacks count as 0.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), quantize(vector_col).alias("vector"), is_query.alias("asked"))
    rows = materialize(rows.where("id is not null and vector is not null"), "integer-vectors")
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 1)
    packed = "ids array<long>, data binary"
    placed = rows.select("id", "vector").mapInArrow(_likeness(width), "id long, vector array<long>, place long")
    placed = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id").select("id", "vector")
    blocks = materialize(placed.mapInArrow(_pack(width, BLOCK), packed), "vector-blocks")
    queries = materialize(rows.where("asked").select("id", "vector").mapInArrow(_pack(width, 256), packed), "query-blocks")
    spread = 2 * vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(spread, -(-blocks.count() // BLOCKS_A_GROUP))
    chunks = max(1, -(-queries.count() * 256 // QUERIES_A_GROUP))

    def dealt(table: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        # Both numbers are long on both sides: an int and a long of one value are shuffled to different partitions.
        own_group = F.pmod(F.xxhash64("ids"), F.lit(count)).cast("long").alias(own)
        every_other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other)
        return table.select("*", own_group, every_other)

    grid = dealt(blocks, "shard", shards, "chunk", chunks).groupBy("shard", "chunk")
    asked = dealt(queries, "chunk", chunks, "shard", shards).groupBy("shard", "chunk")
    found = grid.cogroup(asked).applyInArrow(_search(width, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
