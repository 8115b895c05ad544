"""First, n-th and frequency operators over groups of rows.

All of them avoid sorting a whole group in one task: the first row of a group is a
``min`` over an ordering struct (partially aggregated before the shuffle), the n-th
row uses ``row_number`` whose ``WindowGroupLimit`` keeps at most ``n`` rows per group
on each map task, and counts are plain partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.operators.cooldown import nulls_last_struct


def first_ids(df: DataFrame, keys: Sequence[str], order: Sequence[str], id_col: str) -> DataFrame:
    """The id of each group's first row in ``order`` (nulls last), ``id_col`` breaking ties.
    Null keys form one group, as ``GROUP BY`` does."""
    first = F.min(F.struct(nulls_last_struct(order).alias("o"), F.col(id_col).alias("id")))
    return df.groupBy(*keys).agg(first.alias("_first")).select(F.col("_first.id").alias(id_col))


def flag_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], id_col: str, out: str) -> DataFrame:
    """Mark the first row of each group; the flag comes back through a join on the unique
    row id, so a hot group costs no skewed join."""
    firsts = first_ids(df, keys, order, id_col).withColumn(out, F.lit(True))
    return df.join(firsts, on=id_col, how="left").withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], id_col: str) -> DataFrame:
    return df.join(first_ids(df, keys, order, id_col), on=id_col, how="left_semi")


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], id_col: str, carried: Sequence[str]) -> DataFrame:
    """The first row of each group in ``order``, as ``id_col`` and the ``carried`` columns. They come
    out of the grouping itself, so ``df`` is not joined again; repeated rows change nothing."""
    row = F.struct(nulls_last_struct(order).alias("o"), F.col(id_col).alias(id_col), *[F.col(c).alias(c) for c in carried])
    return df.groupBy(*keys).agg(F.min(row).alias("_row")).select(*[f"_row.{c}" for c in (id_col, *carried)])


def nth_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int) -> DataFrame:
    """The n-th row of each group in ``order`` (nulls last); shorter groups yield nothing."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == n).drop("_rn")


def group_counts(
    df: DataFrame, keys: Sequence[str], out: str, counted: "F.Column | None" = None, source: DataFrame | None = None
) -> DataFrame:
    """Add the number of rows sharing ``keys``; rows outside ``counted`` (and rows with a
    null key) are not counted and get a null count. Rows of ``source`` are counted where it
    is given: ``df`` may then hold a part of them.

    The counts come back through a null-safe join: Spark shuffles both of its sides anew, so
    adaptive execution can split the partition of a group that holds very many rows."""
    source = df if source is None else source
    source = source if counted is None else source.where(counted)
    for k in keys:
        source = source.where(F.col(k).isNotNull())
    counts = source.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(F.count(F.lit(1)).alias(out))
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    return df.join(counts, same, "left").select(*df.columns, out)
