"""Keyed tables kept current by streaming micro-batches.

A stored table is a report of the versioned sink (:mod:`campaignlens.sources.sinks`)
partitioned by a day column. An upsert rewrites only the days it touches: the days of
the incoming rows and the days where the replaced or removed keys lived before. The
new versions of those days are committed together in one commit file, so a reader
sees either the state before the micro-batch or after it.

Upserts are idempotent: a micro-batch replayed after a failure carries the same
absolute values and gives the same stored rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.sources import sinks


def null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def stored(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """The current rows of a stored table (empty with ``schema`` before the first commit)."""
    stored_rows = sinks.read_published(spark, root, name) if sinks.has_commits(spark, root, name) else None
    if stored_rows is None:
        return spark.createDataFrame([], schema)
    return stored_rows.drop("as_of")


def upsert(
    spark: SparkSession,
    root: str,
    name: str,
    changes: DataFrame,
    keys: list[str],
    day_col: str,
    removed: DataFrame | None = None,
    tag: str = "",
) -> None:
    """Replace the rows of ``keys`` found in ``changes`` (inserting new keys), delete the
    keys of ``removed``, and commit the touched days as one new version."""
    current = stored(spark, root, name, changes.schema)
    key_rows = changes.select(*keys)
    if removed is not None:
        key_rows = key_rows.unionByName(removed.select(*keys))
    key_rows = key_rows.distinct()
    previous = current.join(key_rows, null_safe_keys(current, key_rows, keys), "left_semi")
    touched = [
        r[0]
        for r in previous.select(day_col).union(changes.select(day_col)).distinct().collect()
        if r[0] is not None
    ]
    if not touched:
        return
    untouched_rows = current.where(F.col(day_col).isin(*touched))
    kept = untouched_rows.join(key_rows, null_safe_keys(untouched_rows, key_rows, keys), "left_anti")
    merged = kept.unionByName(changes.select(*current.columns))
    version = f"{sinks.new_version()}-{tag or uuid.uuid4().hex[:6]}"
    sinks.write_version(merged, root, name, None, version, as_of_col=day_col)
    sinks.commit(spark, root, sorted(touched), version, [name], run=tag)


def append_log(spark: SparkSession, root: str, name: str, rows: DataFrame, tag: str = "") -> None:
    """Append rows to an append-only log table (every committed version counts)."""
    version = f"{sinks.new_version()}-{tag or uuid.uuid4().hex[:6]}"
    sinks.write_version(rows, root, name, None, version)
    sinks.commit(spark, root, None, version, [name], run=tag)


def read_log(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """All committed rows of a log table (empty with ``schema`` before the first commit)."""
    logged = sinks.read_all_committed(spark, root, name) if sinks.has_commits(spark, root, name) else None
    if logged is None:
        return spark.createDataFrame([], schema)
    return logged.drop("as_of")
