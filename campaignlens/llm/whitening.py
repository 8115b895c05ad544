"""Whitening of embeddings with an exact covariance from bit planes.

Components are made integers. Of each block of rows, every component's integers are split into
bit planes: plane ``p`` packs bit ``p`` of 64 rows into a word. The sum over rows of the product
of two components is then the sum over all pairs of their planes of ``2 ** (p + q)`` times the
number of bits that both have set, which is exact. Sums of blocks are added by Spark in
decimals, and the covariance is centred in integers before it becomes floating point, so no
digits are lost however many rows there are and however far their mean is from zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.storage import materialize
from campaignlens.llm.topk_search import quantize

SCALE = 1024
LARGEST = 1 << 50  # integers whose products Spark's decimals can still add up
BLOCK_ROWS = 8192


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows; components that a shorter vector lacks are 0."""
    if column.null_count == 0 and len(column) and (np.diff(column.offsets) == width).all():
        return column.flatten().to_numpy().reshape(-1, width)
    rows = np.zeros((len(column), width), np.int64)
    for row, values in zip(rows, column.to_pylist()):
        row[: len(values)] = values
    return rows


def cross_products(rows: np.ndarray) -> tuple[list[int], list[list[int]]]:
    """Exact sums of each column and of the products of each two columns."""
    count, width = rows.shape
    low = rows.min(axis=0)
    shifted = (rows - low).astype(np.uint64)  # never negative, with as few bits as the block needs
    planes = max(1, int(shifted.max()).bit_length())
    bits = (shifted.T[:, None, :] >> np.arange(planes, dtype=np.uint64)[None, :, None] & np.uint64(1)).astype(np.uint8)
    padded = np.pad(bits, ((0, 0), (0, 0), (0, -count % 64)))
    packed = np.ascontiguousarray(np.packbits(padded, axis=2)).view(np.uint64)
    weights = [1 << p for p in range(planes)]
    plane_sums = np.bitwise_count(packed).sum(axis=2, dtype=np.int64)
    sums = [sum(w * int(c) for w, c in zip(weights, own)) for own in plane_sums]
    lows = [int(v) for v in low]
    products = [[0] * width for _ in range(width)]
    for i in range(width):
        both = np.zeros((width - i, 2 * planes - 1), np.int64)  # set bits by the power of two they stand for
        for p in range(planes):
            both[:, p : p + planes] += np.bitwise_count(packed[i:] & packed[i, p]).sum(axis=2, dtype=np.int64)
        for j, powers in enumerate(both.tolist(), i):
            shared = sum(c << power for power, c in enumerate(powers))
            products[i][j] = shared + lows[i] * sums[j] + lows[j] * sums[i] + count * lows[i] * lows[j]
    return [s + count * v for s, v in zip(sums, lows)], products


def _scatter(width: int):
    """Rows ``i, j, total``: sums of products of components, of single components (``j`` -1) and of rows (``i`` -1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], int] = {}

        def add(rows: np.ndarray) -> None:
            sums, products = cross_products(rows)
            found = {(-1, -1): len(rows)} | {(i, -1): s for i, s in enumerate(sums)}
            found |= {(i, j): products[i][j] for i in range(width) for j in range(i, width)}
            for place, value in found.items():
                totals[place] = totals.get(place, 0) + value

        held = np.zeros((0, width), np.int64)
        for batch in batches:
            held = np.concatenate([held, _matrix(batch.column(0), width)])
            whole = len(held) // BLOCK_ROWS * BLOCK_ROWS
            for at in range(0, whole, BLOCK_ROWS):
                add(held[at : at + BLOCK_ROWS])
            held = held[whole:]
        if len(held):
            add(held)
        if totals:
            i, j = zip(*totals)
            yield pa.record_batch([pa.array(i), pa.array(j), pa.array([str(v) for v in totals.values()])], ["i", "j", "total"])

    return run


def _project(width: int, n: int, sums: list[int], components: np.ndarray, scales: np.ndarray):
    """Whitened values of every vector, and its exact squared distance from the mean times ``n ** 2``."""
    means = [divmod(s, n) for s in sums]
    whole, part = np.array([w for w, _ in means]), np.array([r / n for _, r in means])
    totals = np.array(sums, object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1), width)
            centred = rows - whole - part
            if float(np.abs(centred).max(initial=0) + 1) ** 2 * width * n**2 < 1 << 62:
                distances = ((n * (rows - whole) - np.array([r for _, r in means])) ** 2).sum(axis=1).tolist()
            else:  # beyond 64 bits
                distances = ((n * rows.astype(object) - totals) ** 2).sum(axis=1).tolist()
            values = centred @ components / scales
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(scales), pa.array(values.ravel(), from_pandas=True))
            yield pa.record_batch([batch.column(0), pa.array([str(d) for d in distances], pa.string()), lists], ["vec_id", "deviation", "values"])

    return run


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project all vectors on the directions in which they vary most, scaled to unit variance.

    Components become ``floor(1024 * c)``. Returns one row per vector and direction:
    ``vec_id``, ``component`` from 1 by falling variance, ``n`` vectors in all, ``deviation``
    (squared distance from the mean times ``n ** 2``, exact, a decimal), the ``whitened`` value,
    the share of the variance ``explained`` by the direction, and ``identity_error``, how far
    the covariance of the whitened values is from the identity at most.

    Vectors that are null or hold a null or non-finite component take no part, nor do those
    with a component of 2 ** 40 or more in size; components that a shorter vector lacks count as 0. Repeated rows count each time. A direction in which the
    vectors do not vary has null ``whitened`` values. An empty table gives an empty result.
    Only the sums over pairs of components reach the driver. Needs ``spark.checkpoint.dir``.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), quantize(vector_col, SCALE).alias("vector"))
    rows = rows.where(F.forall("vector", lambda x: x.between(-LARGEST, LARGEST)))
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 1)
    scatter = rows.select("vector").mapInArrow(_scatter(width), "i long, j long, total string")
    found = {(r.i, r.j): int(r.total) for r in scatter.groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    n = found.get((-1, -1), 0)
    sums = [found.get((i, -1), 0) for i in range(width)]
    covariance = np.zeros((width, width))
    for i in range(width if n else 0):
        for j in range(i, width):
            covariance[i, j] = covariance[j, i] = float(Fraction(n * found[i, j] - sums[i] * sums[j], n * n))
    variances, directions = np.linalg.eigh(covariance)
    kept = min(components, width)
    variances, directions = variances[::-1][:kept], directions[:, ::-1][:, :kept]
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(kept)])
    trace = float(np.trace(covariance))
    scales = np.sqrt(np.where(variances > trace * width * np.finfo(float).eps, variances, np.nan))
    projected = rows.mapInArrow(_project(width, max(n, 1), sums, directions, scales), "vec_id long, deviation string, values array<double>")
    stored = materialize(projected.withColumn("deviation", F.col("deviation").cast("decimal(38,0)")), "whitened-vectors")
    error = _identity_error(stored, kept)
    shares = F.array(*[F.lit(float(v) / trace if trace else None).cast("double") for v in np.maximum(variances, 0)])
    return stored.select("*", F.posexplode("values").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def _identity_error(stored: DataFrame, kept: int) -> float | None:
    """The largest entry of the whitened values' covariance minus the identity; null without any."""
    values = [F.col("values")[i] for i in range(kept)]
    pairs = [(i, j) for i in range(kept) for j in range(i, kept)]
    found = stored.agg(*[F.covar_pop(values[i], values[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max((abs(c - (i == j)) for c, (i, j) in zip(found, pairs) if c is not None), default=None)
