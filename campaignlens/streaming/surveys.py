"""Passing surveys per manager and day, maintained while tasks stream in.

A late survey takes its place in the cooldown by finish time: it can reject surveys counted
before, or let rejected ones count again. Each micro-batch re-runs the cascade for the surveys
whose verdict it can change (as for applications), replaces their stored verdicts, and counts
the days of these surveys anew. Replaying a micro-batch gives the same stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campaignlens.config import DEFAULT, CampaignConfig
from campaignlens.functions import columns as C
from campaignlens.plans.surveys import DAY_SECONDS, survey_rows, survey_seconds
from campaignlens.sources import schemas
from campaignlens.sources.tables import CampaignTables, distinct_by_id
from campaignlens.streaming import store
from campaignlens.streaming.applications import revise_cascade

HISTORY = "survey_history"
PASSING = "passing_surveys"
COUNTS = "daily_surveys"
HISTORY_SCHEMA = (
    "task_id bigint, bank_id bigint, manager_id bigint, mobile string, id_card string, "
    "research_over_time timestamp_ntz, day date, passes boolean"
)
PASSING_SCHEMA = "task_id bigint, manager_id bigint, day date"
COUNTS_SCHEMA = "manager_id bigint, day date, surveys bigint"


def _new_surveys(batch: DataFrame, lookup_root: str, config: CampaignConfig) -> DataFrame:
    """The campaign surveys among a micro-batch's tasks, and whether they pass both gates."""
    rows = survey_rows(CampaignTables(batch.sparkSession, lookup_root, {"tasks": batch}), config)
    passes = (survey_seconds() > config.min_survey_seconds) & (F.col("completion") > config.min_completion)
    rows = rows.select(
        "task_id", "bank_id", F.col("a_user_id").alias("manager_id"), "mobile", "id_card", "research_over_time",
        F.to_date("research_over_time").alias("day"), F.coalesce(passes, F.lit(False)).alias("passes"),
    )
    return distinct_by_id(rows, "task_id")


def _recount(session: SparkSession, store_root: str, affected: DataFrame, tag: str) -> None:
    """Count the stored passing surveys of every day that holds an affected survey."""
    days = affected.select("day").distinct()
    passing = store.stored(session, store_root, PASSING, PASSING_SCHEMA).where(F.col("manager_id").isNotNull())
    counts = passing.join(days, "day", "left_semi").groupBy("manager_id", "day").agg(F.count(F.lit(1)).alias("surveys"))
    before = store.stored(session, store_root, COUNTS, COUNTS_SCHEMA).join(days, "day", "left_semi")
    store.upsert(
        session, store_root, COUNTS, counts.checkpoint(), ["manager_id", "day"], "day", removed=before.checkpoint(), tag=tag
    )


def daily_surveys_stream(
    spark: SparkSession,
    source: str,
    lookup_root: str,
    store_root: str,
    checkpoint: str,
    config: CampaignConfig = DEFAULT,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``daily_surveys`` (manager_id, day, surveys) equal to the batch report over every
    task received. The other tables are fixed lookups under ``lookup_root``; a survey belongs to
    one task, so its completion is known when that task arrives."""
    reader = spark.readStream.schema(schemas.TASKS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        tag = f"b{batch_id}"
        new_rows = _new_surveys(batch, lookup_root, config).checkpoint()
        store.append_log(session, store_root, HISTORY, new_rows, tag)
        history = distinct_by_id(store.read_log(session, store_root, HISTORY, HISTORY_SCHEMA), "task_id")
        gap = config.cooldown_days * DAY_SECONDS
        kept, affected = revise_cascade(
            history, new_rows, C.epoch_seconds("research_over_time"), [], gap, in_rounds=True
        )
        passing = kept.where("passes and day is not null").select("task_id", "manager_id", "day").checkpoint()
        affected = affected.select("task_id", "day").checkpoint()
        store.upsert(session, store_root, PASSING, passing, ["task_id"], "day", removed=affected, tag=tag)
        _recount(session, store_root, affected, tag)

    writer = reader.parquet(source).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stored_daily_surveys(spark: SparkSession, store_root: str) -> DataFrame:
    return store.stored(spark, store_root, COUNTS, COUNTS_SCHEMA).select("manager_id", "day", "surveys")
