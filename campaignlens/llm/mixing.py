"""Mixing sources to target weights by capped water-filling.

Each source has a weight and at most ``epochs`` times its own size to give. The budget is
shared by weight; sources above their cap are clamped to it and what they leave is shared
among the others, again by weight, until no source is above its cap.

A source that must give ``e`` times its size repeats every document ``floor(e)`` times. The
fraction left is one more pass over documents in a seeded random order, ended where the
target is reached. Documents stay whole: the one in which the target lies is taken or left
out, whichever ends nearer to the target. A row's share follows from a few numbers of its
source alone (the pass's end), so no source, however large, is sorted or gathered in one
task: its documents are summed into ``SLICES`` ranges of the random order first, and only the
range that holds the end is looked at in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.llm.storage import materialize

SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, epochs: float = 3.0, budget: float | None = None) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``, ``weight``).

    The targets sum to ``budget`` (by default the size of all sources) unless every source
    is at its cap. Sources of weight 0 get nothing. One row per source is processed; each
    pass over them clamps at least one source or is the last.
    """
    cap = F.col("source_size") * epochs
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    budget = float(total) if budget is None else float(budget)
    level, clamped = None, -1
    while True:
        is_clamped = F.lit(False) if level is None else F.col("weight") * level >= cap
        count, held, open_weight = sources.agg(
            F.count(F.when(is_clamped, 1)), F.sum(F.when(is_clamped, cap)), F.sum(F.when(~is_clamped, F.col("weight")))
        ).first()
        if count == clamped or not open_weight:
            break
        clamped, level = count, max(0.0, budget - (held or 0.0)) / open_weight
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level or 0.0)).cast("double"))


def cycling_weights(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Give the sources, by code point with null last, the ``weights`` in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    turn = (F.row_number().over(order) - 1) % len(weights)
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))


def _draw(seed: int, id_col: str, text_col: str) -> Column:
    """A document's place in the random order: by its id, or by its text if it has none."""
    return F.when(F.col(id_col).isNull(), F.xxhash64(F.lit(seed), F.col(text_col))).otherwise(F.xxhash64(F.lit(seed), F.col(id_col)))


def _copies() -> Column:
    """How often a row with ``draw`` and ``doc_id`` is taken, beside the end of its source's pass."""
    place, end = F.struct("draw", "doc_id"), F.struct(F.col("last_draw").alias("draw"), F.col("last_id").alias("doc_id"))
    again = F.col("last_draw").isNotNull() & ((place < end) | ((place == end) & F.col("last_taken")))
    return F.col("whole") + again.cast("long")


def mixing_plan(
    docs: DataFrame, weigh=cycling_weights, epochs: float = 3.0, seed: int = 42,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How many words the mix takes from every document.

    ``weigh`` adds ``weight`` to a table of ``source`` and ``source_size``. Returns one row
    per input row: ``doc_id``, ``size`` (words), ``source``, ``source_size``, ``target`` (of
    the source) and ``taken``, a multiple of ``size`` and at most ``epochs`` (rounded up)
    times it. The taken words of a source differ from its target by at most half the words
    of one document (and one word of rounding); rows of a source that repeat an id are taken
    or left together and count as one document here, as do rows without an id that repeat a
    text. Documents without words, or with a null text, give none. The same ids, sizes and
    seed give the same plan.
    """
    sized, ends = _sizes_and_ends(docs, weigh, epochs, seed, id_col, text_col, source_col)
    return sized.join(ends, sized["source"].eqNullSafe(ends["source"])).select(
        "doc_id", "size", sized["source"], "source_size", "target", (_copies() * F.col("size")).alias("taken")
    )


def _sizes_and_ends(
    docs: DataFrame, weigh, epochs: float, seed: int, id_col: str, text_col: str, source_col: str
) -> tuple[DataFrame, DataFrame]:
    """The size of every document, and per source its whole passes and where the last one ends."""
    sized = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
            _draw(seed, id_col, text_col).alias("draw"),
        ),
        "document-sizes",
    )
    sized = sized.withColumn("slice", F.expr(f"cast(floor((draw / 18446744073709551616D + 0.5D) * {SLICES}) as int)"))
    slices = materialize(sized.groupBy("source", "slice").agg(F.sum("size").alias("words")), "slice-sizes")
    sources = materialize(weigh(slices.groupBy("source").agg(F.sum("words").alias("source_size"))), "source-weights")
    targets = water_fill(sources, epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    targets = targets.withColumn("whole", whole).withColumn(
        "part", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")
    )
    targets = materialize(targets, "source-targets")

    def end_of_pass(rows: DataFrame, order: list[str], words: str, need: str) -> DataFrame:
        """Per source the row in which a running total of ``words`` reaches ``need``."""
        running = Window.partitionBy("source").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("before", F.coalesce(F.sum(words).over(running), F.lit(0)))
        return rows.where(f"before < {need} and before + {words} >= {need}")

    same_source = slices["source"].eqNullSafe(targets["source"])
    reached = end_of_pass(slices.join(targets, same_source).select(slices["*"], "part"), ["slice"], "words", "part")
    reached = materialize(reached.selectExpr("source", "slice", "part - before as need"), "last-slices")
    inside = sized.join(reached, sized["source"].eqNullSafe(reached["source"]) & (sized["slice"] == reached["slice"]))
    inside = inside.groupBy(sized["source"], "draw", "doc_id").agg(F.sum("size").alias("size"), F.first("need").alias("need"))
    last = end_of_pass(inside, ["draw", "doc_id"], "size", "need")
    last = last.selectExpr("source as last_source", "draw as last_draw", "doc_id as last_id", "2 * (need - before) >= size as last_taken")

    ends = materialize(targets.join(last, F.col("source").eqNullSafe(F.col("last_source")), "left").drop("last_source", "weight"), "pass-ends")
    return sized, ends


def mix_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weigh=cycling_weights, epochs: float = 3.0, seed: int = 42,
) -> DataFrame:
    """The mix itself, rows unchanged: each document as often as its plan says.

    Documents of which nothing is taken are left out. Rows meet the plan through their
    source, so those without an id, or repeating one, are mixed like any other.
    """
    _, ends = _sizes_and_ends(docs, weigh, epochs, seed, id_col, text_col, source_col)
    rows = docs.where(F.col(text_col).rlike(WORD)).select(
        F.struct(*docs.columns).alias("row"), F.col(source_col).alias("row_source"), F.col(id_col).alias("doc_id"),
        _draw(seed, id_col, text_col).alias("draw"),
    )
    rows = rows.join(ends, rows["row_source"].eqNullSafe(ends["source"]))
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), _copies().cast("int")))).select("row.*")
