"""Cooldown measured from the last kept row.

Within a key, rows are taken in order. The first row is kept and becomes the anchor;
a later row is kept, and becomes the anchor, when it is at least ``gap`` after the
anchor. Rejected rows never move the anchor, which is why neither ``lag`` nor a
session window computes this rule: days 0, 60, 120 keep 0 and 120.

Plan (three shuffles, all JVM-side, no Python):

1. ``groupBy(key, time)`` keeps one entry per distinct time with the first row of its
   ties. Partial aggregation runs before the shuffle, so a hot key is reduced to its
   distinct times on the map side.
2. ``groupBy(key)`` collects the sorted distinct times and folds them with
   ``aggregate`` into the anchor list. The array is bounded by the distinct times of
   one key: at date grain by the number of days in the data. At second grain nothing
   bounds it, so with ``in_rounds`` no times are collected at all: each round finds the
   next anchor of every key with a grouped minimum, and there are at most as many rounds
   as the data's span holds gaps, plus one.
3. The verdicts come back to the rows either by a semi-join on the row id (filter
   mode: unique key, no skew; a cascade joins back once, after its last pass) or by a join on ``(key, time)`` (flag mode, which also
   needs the day gap; skew is bounded by the rows of one key on one time).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stands for a null time in the per-key arrays; sorts after every real time.
NULL_TIME = 4_611_686_018_427_387_904  # 2**62


def nulls_last_struct(cols: Sequence[str]) -> Column:
    """A struct that orders like ``ORDER BY cols ASC NULLS LAST``."""
    fields = []
    for i, c in enumerate(cols):
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return F.struct(*fields)


def _keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _with_time(df: DataFrame, time: Column) -> DataFrame:
    return df.withColumn("_t", time.cast("bigint")).withColumn("_tk", F.coalesce(F.col("_t"), F.lit(NULL_TIME)))


def _fold_facts(per_time: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Anchor facts per (key, time) by folding each key's sorted distinct times."""
    per_key = per_time.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_tk").alias("t"), F.col("_first_id").alias("id")))).alias("_ts")
    )
    anchors = F.expr(
        "aggregate(_ts, cast(array() as array<bigint>), (acc, x) -> "
        f"case when x.t = {NULL_TIME} then acc "
        f"when size(acc) = 0 or x.t - element_at(acc, -1) >= {int(gap)} then concat(acc, array(x.t)) "
        "else acc end)"
    )
    facts = F.expr(
        "transform(_ts, x -> struct("
        "x.t as _tk, x.id as _first_id, "
        f"case when x.t = {NULL_TIME} then _ts[0].t = {NULL_TIME} else array_contains(_anchors, x.t) end as _is_anchor, "
        "array_max(filter(_anchors, a -> a < x.t)) as _prev_anchor, "
        "array_max(filter(_anchors, a -> a <= x.t)) as _anchor_le))"
    )
    return per_key.withColumn("_anchors", anchors).select(*keys, F.inline(facts))


def _frontier_facts(per_time: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Anchor facts per (key, time), however many distinct times a key has.

    Each round takes, per key, the smallest time at least ``gap`` after the key's last
    anchor: a join with one row per key and a grouped minimum (partially aggregated),
    so no key's times are ever collected together. The number of rounds is bounded by
    the span of the data divided by the gap, plus one; each round is checkpointed."""
    real = per_time.where(F.col("_tk") != NULL_TIME).select(*keys, "_tk")
    frontier = real.groupBy(*keys).agg(F.min("_tk").alias("_a")).checkpoint()
    found = [frontier]
    while True:
        step = (
            real.join(frontier, list(keys))
            .where(F.col("_tk") >= F.col("_a") + F.lit(int(gap)))
            .groupBy(*keys)
            .agg(F.min("_tk").alias("_a"))
            .checkpoint()
        )
        if step.isEmpty():
            break
        found.append(step)
        frontier = step
    union = found[0]
    for f in found[1:]:
        union = union.unionByName(f)
    anchors = union.groupBy(*keys).agg(F.array_sort(F.collect_list("_a")).alias("_anchors"))
    return per_time.join(anchors, list(keys), "left").select(
        *keys,
        "_tk",
        "_first_id",
        # A null time is a first row only where the key has no other time.
        F.when(F.col("_tk") == NULL_TIME, F.col("_anchors").isNull())
        .otherwise(F.array_contains("_anchors", F.col("_tk")))
        .alias("_is_anchor"),
        F.expr("array_max(filter(_anchors, a -> a < _tk))").alias("_prev_anchor"),
        F.expr("array_max(filter(_anchors, a -> a <= _tk))").alias("_anchor_le"),
    )


def _anchor_groups(
    rows: DataFrame, keys: Sequence[str], ties: Sequence[str], id_col: str, gap: int,
    in_rounds: bool = False, carried: Sequence[str] = (),
) -> DataFrame:
    """One row per (key, distinct time) with the first row id of its ties and its anchor
    facts. With ``carried``, ``_first_id`` is a struct of those columns of the first row."""
    per_time = rows.where(_keys_present(keys)).groupBy(*keys, "_tk")
    if ties or carried:
        first = F.struct(nulls_last_struct([*ties, id_col]).alias("o"), (F.struct(*carried) if carried else F.col(id_col)).alias("id"))
        per_time = per_time.agg(F.min(first).alias("_first")).select(*keys, "_tk", F.col("_first.id").alias("_first_id"))
    else:
        # Ties broken by id alone: a plain minimum, which hash-aggregates.
        per_time = per_time.agg(F.min(id_col).alias("_first_id"))
    return _frontier_facts(per_time.checkpoint(), keys, gap) if in_rounds else _fold_facts(per_time, keys, gap)


def cooldown_flags(
    df: DataFrame,
    keys: Sequence[str],
    time: Column,
    ties: Sequence[str],
    id_col: str,
    gap: int,
    units_per_day: int,
    keep_col: str,
    gap_col: str,
    in_rounds: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add the cooldown verdict and the whole-day gap from the anchor in force.

    ``time`` is a bigint measure (epoch days or epoch seconds); ``ties`` order rows that
    share a time (nulls last), ``id_col`` is unique and breaks remaining ties. A row with
    a null key column gets null verdict and gap. A null time is rejected unless it is
    the key's first row; its gap is null, as is the gap of the key's first row.

    Where ``df`` is ``source`` with more columns, such as the verdicts of another key, the
    anchors are found in ``source`` and do not wait for those columns.
    """
    rows = _with_time(df, time)
    found_in = rows if source is None else _with_time(source, time)
    groups = _anchor_groups(found_in, keys, ties, id_col, gap, in_rounds)
    joined = rows.join(groups, on=[*keys, "_tk"], how="left")
    is_first_of_time = F.col(id_col) == F.col("_first_id")
    anchor = F.when(is_first_of_time, F.col("_prev_anchor")).otherwise(F.col("_anchor_le"))
    gap_days = F.when(F.col("_t").isNotNull(), F.floor((F.col("_t") - anchor) / F.lit(units_per_day)).cast("int"))
    return joined.select(
        *[c for c in df.columns],
        (F.col("_is_anchor") & is_first_of_time).alias(keep_col),
        gap_days.alias(gap_col),
    )


def cooldown_keep(
    df: DataFrame, keys: Sequence[str], time: Column, ties: Sequence[str], id_col: str, gap: int,
    in_rounds: bool = False,
) -> DataFrame:
    """Only the rows the cooldown keeps; rows with a null key column leave."""
    return cooldown_cascade(df, [keys], time, ties, id_col, gap, in_rounds)


def cooldown_cascade(
    df: DataFrame,
    key_sets: Sequence[Sequence[str]],
    time: Column,
    ties: Sequence[str],
    id_col: str,
    gap: int,
    in_rounds: bool = False,
) -> DataFrame:
    """Apply the cooldown per key set in turn, each pass on the previous pass's survivors.

    The survivors of a pass carry the few columns that the next one needs, so ``df`` itself is
    read once for all passes and once more for the rows that stay."""
    carried = list(dict.fromkeys([id_col, *ties, *(k for keys in key_sets for k in keys), "_t", "_tk"]))
    kept = _with_time(df, time).select(*carried)
    for keys in key_sets:
        groups = _anchor_groups(kept, keys, ties, id_col, gap, in_rounds, carried)
        kept = groups.where("_is_anchor").select("_first_id.*")
    return df.join(kept.select(id_col), on=id_col, how="left_semi")
