"""Quality classifier by co-training a text view and a metadata view.

One logistic model sees only what a text looks like (the frequency of each byte, and how its
words and lines repeat), the other only the metadata beside it (language, source, length).
Both start from labelled documents. In every round each model labels the unlabelled documents
it is sure of, and the *other* model trains on them too. A model is sure only when its
calibrated probability passes a bound, so a view that knows little teaches little. The
calibrated scores of both views are combined by a last small model.

At most ``labelled`` labelled documents, drawn by a hash of their id, are fitted on the driver.
All other documents take part in co-training where they lie: for every step of a fit, Spark adds
up what the documents that the other model is sure of contribute to its slope and curvature, and
only these sums reach the driver. Features are computed once and stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.storage import materialize

META_BUCKETS = 64
SCHEMA = "doc_id long, row_key long, text_score double, page_score double, score double, kept boolean"


def text_features(text: bytes) -> np.ndarray:
    """What the text view sees of one whole text."""
    size = max(1, len(text))
    shares = np.sqrt(np.bincount(np.frombuffer(text, np.uint8), minlength=256) / size)
    words, lines = text.split(), text.split(b"\n")
    count = max(1, len(words))
    counts = [np.log1p(len(words)), len(text) / count / 10, len(set(words)) / count, len(set(lines)) / len(lines), len(lines) / count]
    return np.concatenate((shares, counts))


def page_features(lang: str | None, source: str | None, size: int | None) -> np.ndarray:
    """What the metadata view sees: hashed language, source and both together, and the length."""
    row = np.zeros(META_BUCKETS + 2)
    for value in (f"lang {lang}", f"source {source}", f"both {lang} {source}"):
        row[xxhash.xxh32_intdigest(value) % META_BUCKETS] += 1
    row[-2:] = np.log1p(max(0, size or 0)) / 10, size is None
    return row


@dataclass
class Logistic:
    """Logistic regression on standardised columns, fitted by Newton steps."""

    mean: np.ndarray
    scale: np.ndarray
    weight: np.ndarray

    @classmethod
    def fit(
        cls, x: np.ndarray, y: np.ndarray, ridge: float = 1.0,
        further: Callable[[Logistic], np.ndarray | None] | None = None, start: np.ndarray | None = None,
    ) -> Logistic:
        """Fit from ``start`` on. ``further`` gives the sums of rows that are elsewhere."""
        size = x.shape[1] + 1
        view = cls(x.mean(axis=0, dtype=float), x.std(axis=0, dtype=float) + 1e-3, np.zeros(size) if start is None else start.copy())
        penalty = np.full(size, ridge)
        penalty[-1] = 1e-6
        for _ in range(15):
            sums = view.sums(x, y)
            if further is not None:
                more = further(view)
                if more is None:
                    further = None  # no row elsewhere takes part, whatever the weights
                else:
                    sums += more
            step = np.linalg.solve(sums[1:] + np.diag(penalty), sums[0] + penalty * view.weight)
            view.weight = view.weight - step
            if np.abs(step).max() < 1e-4:
                break
        return view

    def sums(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Slope (first row) and curvature of the loss, in slices so that ``x`` is never copied whole."""
        total = np.zeros((len(self.weight) + 1, len(self.weight)))
        for at in range(0, len(x), 2048):
            part = x[at : at + 2048]
            z = np.column_stack(((part - self.mean) / self.scale, np.ones(len(part))))
            p = 1 / (1 + np.exp(-np.clip(z @ self.weight, -30, 30)))
            total[0] += z.T @ (p - y[at : at + 2048])
            total[1:] += (z * (p * (1 - p) + 1e-6)[:, None]).T @ z
        return total

    def margin(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale @ self.weight[:-1] + self.weight[-1], -30, 30)

    def chance(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


@dataclass
class CoTrained:
    """Both views, the calibration of each, their combination and the bound below which documents go."""

    views: list[Logistic]
    scales: list[Logistic]
    joint: Logistic
    bound: float

    def scores(self, x: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        margins = [view.margin(own)[:, None] for view, own in zip(self.views, x)]
        scaled = [scale.margin(m) for scale, m in zip(self.scales, margins)]
        return (*(1 / (1 + np.exp(-s)) for s in scaled), self.joint.chance(np.column_stack(scaled)))


#: Sums for view ``k`` over the documents outside, labelled by the other view and its calibration.
Outside = Callable[[int, Logistic, Logistic], Callable[[Logistic], np.ndarray | None]]


def co_train(labelled: list[np.ndarray], good: np.ndarray, outside: Outside, rounds: int = 3, keep_good: float = 0.995) -> CoTrained:
    """Fit on labelled rows, given as one matrix per view, and on the documents ``outside``.

    Every fourth labelled row is held back from the views; it calibrates them, fits their
    combination and sets the bound: the highest one, up to even odds, that keeps
    ``keep_good`` of the good rows held back.
    """
    held = np.arange(len(good)) % 4 == 3 if len(good) >= 40 else np.ones(len(good), bool)
    train = ~held if len(good) >= 40 else held

    def calibrated(views: list[Logistic]) -> list[Logistic]:
        return [Logistic.fit(v.margin(x[held])[:, None], good[held]) for v, x in zip(views, labelled)]

    views = [Logistic.fit(x[train], good[train]) for x in labelled]
    scales = calibrated(views)
    for _ in range(rounds):
        views = [
            Logistic.fit(labelled[k][train], good[train], further=outside(k, views[1 - k], scales[1 - k]), start=views[k].weight)
            for k in range(2)
        ]
        scales = calibrated(views)
    joined = np.column_stack([s.margin(v.margin(x[held])[:, None]) for s, v, x in zip(scales, views, labelled)])
    joint = Logistic.fit(joined, good[held])
    kept = joint.chance(joined[good[held] == 1])
    return CoTrained(views, scales, joint, min(0.5, float(np.quantile(kept, 1 - keep_good))) if len(kept) else 0.0)


def _matrices(rows: pa.RecordBatch) -> list[np.ndarray]:
    """Stored features of both views."""
    return [np.frombuffer(b"".join(rows.column(n).to_pylist()), np.float32).reshape(rows.num_rows, -1) for n in ("text", "page")]


def _taught_by(pool: DataFrame, sure: float) -> Outside:
    """Sums over the documents of ``pool`` of which the teaching view is sure."""

    def outside(k: int, teacher: Logistic, scale: Logistic) -> Callable[[Logistic], np.ndarray | None]:
        def further(view: Logistic) -> np.ndarray | None:
            def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                total = None
                for batch in batches:
                    x = _matrices(batch)
                    chance = scale.chance(teacher.margin(x[1 - k])[:, None])
                    rows = (chance >= sure) | (chance <= 1 - sure)
                    if rows.any():
                        own = view.sums(x[k][rows], (chance[rows] > 0.5).astype(float))
                        total = own if total is None else total + own
                if total is not None:
                    yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

            def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                total = sum((np.frombuffer(row) for batch in batches for row in batch.column(0).to_pylist()), np.zeros(1))
                if len(total) > 1:
                    yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

            # Added up in a few tasks first, so that what the driver gets does not grow.
            parts = pool.mapInArrow(sums, "total binary").repartition(8).mapInArrow(add, "total binary").collect()
            return sum(np.frombuffer(row.total) for row in parts).reshape(-1, len(view.weight)) if parts else None

        return further

    return outside


def _features(rows: pa.RecordBatch) -> list[np.ndarray]:
    texts = rows.column(1).cast(pa.binary()).to_pylist()
    pages = zip(*(rows.column(k).to_pylist() for k in (2, 3, 4)))
    return [np.stack([text_features(t or b"") for t in texts]), np.stack([page_features(*p) for p in pages])]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            yield batch.slice(at, 512)


def classify_quality(
    docs: DataFrame, labels: DataFrame, labelled: int = 16_000, rounds: int = 3,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Score the quality of every document from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    ``docs`` also has ``lang``, ``source`` and ``n_chars``; nulls in any of them are values
    like others, and a null text counts as empty. Returns one row per input row: ``doc_id``,
    the calibrated ``text_score`` and ``page_score``, ``score`` and ``kept``. Without labels
    of both kinds nothing can be learnt: all scores are 1 and every document is kept.
    Needs ``spark.checkpoint.dir``.
    """
    return _scored(docs, labels, labelled, rounds, id_col, text_col).drop("row_key")


def drop_rejected(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that the classifier keeps, all columns unchanged; rows sharing an id are judged apart."""
    rejected = _scored(docs, labels, 16_000, 3, id_col, text_col).where("not kept")
    rejected = rejected.select(F.col("doc_id").alias(id_col), F.col("row_key").alias("_row_key")).distinct()
    return docs.withColumn("_row_key", _row_key(text_col)).join(rejected, [id_col, "_row_key"], "left_anti").select(docs.columns)


def _row_key(text_col: str) -> Column:
    """Tells rows of one id apart by all that the classifier sees of them."""
    return F.xxhash64(text_col, "lang", "source", "n_chars")


def _scored(docs: DataFrame, labels: DataFrame, labelled: int, rounds: int, id_col: str, text_col: str, sure: float = 0.98) -> DataFrame:
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.col("lang").cast("string"),
        F.col("source").cast("string"), F.col("n_chars").cast("long"), _row_key(text_col).alias("row_key"),
    )
    labels = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    present = rows.select("doc_id").distinct().join(labels, "doc_id")
    # Bounded by the parameter, so the list is small enough to go to every task.
    quality = dict(map(tuple, present.orderBy(F.xxhash64(F.lit("quality"), "doc_id"), "doc_id").limit(labelled).collect()))
    if set(quality.values()) != {0, 1}:
        one = F.lit(1.0)
        return rows.select("doc_id", "row_key", one.alias("text_score"), one.alias("page_score"), one.alias("score"), F.lit(True).alias("kept"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            if part.num_rows:
                views = [pa.array([row.tobytes() for row in view.astype(np.float32)], pa.binary()) for view in _features(part)]
                yield pa.record_batch([part.column(0), part.column(5), *views], ["doc_id", "row_key", "text", "page"])

    spark = docs.sparkSession
    features = materialize(rows.mapInArrow(describe, "doc_id long, row_key long, text binary, page binary"), "quality-features")
    drawn = F.broadcast(spark.createDataFrame(list(quality.items()), "drawn_id long, quality int"))
    taught = features.join(drawn, features.doc_id == drawn.drawn_id).select("doc_id", "text", "page").dropDuplicates(["doc_id"])
    matrices = [np.zeros((len(quality), size), np.float32) for size in (len(text_features(b"")), META_BUCKETS + 2)]
    places = {doc_id: at for at, doc_id in enumerate(quality)}
    for doc_id, *views in taught.toLocalIterator():
        for matrix, view in zip(matrices, views):
            matrix[places[doc_id]] = np.frombuffer(view, np.float32)
    pool = features.join(drawn, features.doc_id == drawn.drawn_id, "left_anti").select("text", "page")
    model = co_train(matrices, np.array(list(quality.values()), float), _taught_by(pool, sure), rounds)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            if part.num_rows:
                text, page, joint = shared.value.scores(_matrices(part))
                yield pa.record_batch(
                    [part.column(0), part.column(1), *map(pa.array, (text, page, joint, joint >= shared.value.bound))],
                    ["doc_id", "row_key", "text_score", "page_score", "score", "kept"],
                )

    return features.mapInArrow(score, SCHEMA)
