"""Neighbour gaps and runs along a key's timeline.

``lag``/``lead`` over ``Window.partitionBy(key)`` would sort all rows of a key in one task,
and one creator may own a third of all filings. Neighbours are therefore found among the
distinct seconds of each key, reduced before the shuffle: their number is bounded by the time
span of the data, however many rows there are. They are then joined back to the rows. Runs are
labelled per ``(key, bucket)``, a bucket being a span of time, with a carry between buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def neighbor_times(df: DataFrame, keys: Sequence[str], time: str, id_col: str) -> DataFrame:
    """Add ``_prev_time`` and ``_next_time``: the ``time`` (bigint seconds) of the previous
    and next row of the same key in ``(time, id)`` order, nulls last; null at the ends."""
    names = [f"_k{i}" for i in range(len(keys))]
    moments = df.groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names)], F.col(time).alias("_t")).agg(
        F.min(id_col).alias("_first_id"), F.max(id_col).alias("_last_id")
    )
    w = Window.partitionBy(*names).orderBy(F.col("_t").asc_nulls_last())
    moments = moments.select("*", F.lag("_t").over(w).alias("_prev"), F.lead("_t").over(w).alias("_next"))
    # Spark shuffles both sides of a null-safe join anew, so adaptive execution can split a
    # partition that one second fills.
    same = F.col(time).eqNullSafe(F.col("_t"))
    for k, n in zip(keys, names):
        same = same & F.col(k).eqNullSafe(F.col(n))
    # Rows of one second are each other's neighbours, apart from the first and the last of them.
    return df.join(moments, same, "left").select(
        *df.columns,
        F.when(F.col(id_col) == F.col("_first_id"), F.col("_prev")).otherwise(F.col(time)).alias("_prev_time"),
        F.when(F.col(id_col) == F.col("_last_id"), F.col("_next")).otherwise(F.col(time)).alias("_next_time"),
    )


def burst_flags(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    id_col: str,
    seconds: int,
    ok_col: str = "burst_ok",
    prev_gap_col: str = "prev_gap_seconds",
) -> DataFrame:
    """A row fails when its previous or next row of the key is at most ``seconds`` away;
    a lone row passes. Adds the verdict and the seconds since the previous row."""
    n = neighbor_times(df, keys, time, id_col)
    prev_gap = F.col(time) - F.col("_prev_time")
    next_gap = F.col("_next_time") - F.col(time)
    ok = ~(F.coalesce(prev_gap <= seconds, F.lit(False)) | F.coalesce(next_gap <= seconds, F.lit(False)))
    return n.select(*df.columns, prev_gap.alias(prev_gap_col), ok.alias(ok_col))


def lone_ids(df: DataFrame, keys: Sequence[str], time: str, id_col: str, seconds: int) -> DataFrame:
    """The ids of the rows that pass the rule of :func:`burst_flags`, without joining the rows again.

    Rows that share a second fail together, so every passing row is alone in its second and the
    distinct seconds carry all ids needed. ``time`` must not be null."""
    w = Window.partitionBy(*keys).orderBy(time)
    moments = df.groupBy(*keys, time).agg(F.min(id_col).alias(id_col), F.count(F.lit(1)).alias("_n"))
    moments = moments.select("*", F.lag(time).over(w).alias("_prev"), F.lead(time).over(w).alias("_next"))
    far = [F.coalesce(gap > seconds, F.lit(True)) for gap in (F.col(time) - F.col("_prev"), F.col("_next") - F.col(time))]
    return moments.where((F.col("_n") == 1) & far[0] & far[1]).select(id_col)


def burst_filter(df: DataFrame, keys: Sequence[str], time: str, id_col: str, seconds: int) -> DataFrame:
    """Drop both rows of every pair of neighbours at most ``seconds`` apart."""
    return burst_flags(df, keys, time, id_col, seconds, "_burst_ok", "_prev_gap").where("_burst_ok").select(*df.columns)


def run_ids(
    df: DataFrame, keys: Sequence[str], time: str, id_col: str, start: str, out: str = "run_id",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Label each row with the id of the latest row at or before it (same key, ``(time, id)``
    order) whose Boolean column ``start`` is true: a gaps-and-islands labelling whose
    running scan is done per bucket, with the carry between buckets taken from a
    per-bucket summary."""
    b = F.floor(F.col(time) / F.lit(bucket_seconds))
    rows = df.withColumn("_bucket", b)
    w_in = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(F.col(time).asc_nulls_last(), F.col(id_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = rows.withColumn("_run_in", F.last(F.when(F.col(start), F.col(id_col)), ignorenulls=True).over(w_in))
    last_start = F.max(F.when(F.col(start), F.struct(F.col(time).alias("t"), F.col(id_col).alias("id"))))
    summary = rows.groupBy(*keys, "_bucket").agg(last_start.alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy(F.col("_bucket").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys, "_bucket", F.last(F.col("_last.id"), ignorenulls=True).over(w_b).alias("_carry")
    )
    joined = rows.join(summary, on=[*keys, "_bucket"], how="left")
    return joined.select(*df.columns, F.coalesce(F.col("_run_in"), F.col("_carry")).alias(out))
