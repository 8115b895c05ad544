"""Nearest earlier or later event of the same key, without gathering a key in one task.

Both timelines are reduced to their distinct moments before any shuffle of whole keys. Within
a bucket of time the nearest event is a running value over moments; what a bucket hands on to
the next comes from one row per bucket. A task therefore sorts at most the seconds of one key
and bucket, however many rows share the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def nearest_event(
    rows: DataFrame, events: DataFrame, key: str, time: str, event: str, later: bool = False,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Add ``event`` of the latest event at or before each row (``later``: the earliest at or after).

    ``rows`` and ``events`` have ``key`` and ``time`` (bigint seconds); of several events at one
    time the largest ``event`` counts (``later``: the smallest). Rows without such an event, or
    with a null key or time, get null. Each row stays once.
    """
    moments = rows.select(F.col(key).alias("_k"), F.col(time).alias("_t")).distinct()
    moments = moments.unionByName(
        events.select(F.col(key).alias("_k"), F.col(time).alias("_t"), F.col(event).alias("_e")), allowMissingColumns=True
    ).where("_k is not null and _t is not null")
    best = F.min("_e") if later else F.max("_e")
    moments = moments.groupBy("_k", "_t").agg(best.alias("_e")).withColumn("_b", F.floor(F.col("_t") / bucket_seconds))

    def towards(time_col: str):
        return F.col(time_col).desc() if later else F.col(time_col).asc()

    inside = Window.partitionBy("_k", "_b").orderBy(towards("_t")).rowsBetween(Window.unboundedPreceding, 0)
    across = Window.partitionBy("_k").orderBy(towards("_b")).rowsBetween(Window.unboundedPreceding, -1)
    edge = F.min_by("_e", "_t") if later else F.max_by("_e", "_t")
    carried = (
        moments.where("_e is not null").groupBy("_k", "_b").agg(edge.alias("_edge"))
        .join(moments.select("_k", "_b").distinct(), ["_k", "_b"], "right")
        .select("_k", "_b", F.last("_edge", ignorenulls=True).over(across).alias("_carry"))
    )
    found = (
        moments.withColumn("_in", F.last("_e", ignorenulls=True).over(inside))
        .join(carried, ["_k", "_b"])
        .select("_k", "_t", F.coalesce("_in", "_carry").alias(f"_{event}"))
    )
    # Spark shuffles both sides of a null-safe join anew, so adaptive execution can split a busy key.
    same = F.col(key).eqNullSafe(F.col("_k")) & F.col(time).eqNullSafe(F.col("_t"))
    return rows.join(found, same, "left").select(*rows.columns, F.col(f"_{event}").alias(event))
