"""Surviving applications maintained while tasks stream in.

The phone-then-id cooldown cascade depends on history, and a late application can
turn later rows of its key from kept to rejected or back. Each micro-batch therefore

1. appends its admitted application rows to a history log (shared folder);
2. finds the rows whose verdict can change, and only those: phone keys P of the new
   rows, rows R1 with a phone in P, national-id keys I of R1 and of the new rows, and
   rows R2 with an id in I. A row outside R2 has an id group with no row in P, so its
   phone pass and id pass see exactly what they saw before;
3. re-runs the cascade on complete groups: pass one over every history row whose phone
   key appears in R2, pass two over the pass-one survivors of R2;
4. replaces the stored verdicts of R2 (rows that no longer survive are removed).

Every step is a join or a grouped pass on Spark; the cost of a micro-batch grows with
the keys it touches, not with the whole history. Replaying a micro-batch gives the
same stored rows (history is read de-duplicated by task id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campaignlens.config import DEFAULT, CampaignConfig
from campaignlens.operators.cooldown import cooldown_keep
from campaignlens.plans.applications import ID_KEY, PHONE_KEY
from campaignlens.plans.base import admitted_rows
from campaignlens.sources import schemas
from campaignlens.sources.tables import CampaignTables, distinct_by_id
from campaignlens.streaming import store

HISTORY = "application_history"
SURVIVORS = "surviving_applications"
HISTORY_COLUMNS = ["task_id", "bank_id", "credited_manager", "mobile", "id_card", "apply_time", "apply_date"]
HISTORY_SCHEMA = (
    "task_id bigint, bank_id bigint, credited_manager bigint, mobile string, id_card string, "
    "apply_time timestamp_ntz, apply_date date"
)


def _keys(df: DataFrame, key: tuple[str, str]) -> DataFrame:
    return df.where(F.col(key[0]).isNotNull() & F.col(key[1]).isNotNull()).select(*key).distinct()


def revise_cascade(
    history: DataFrame, new_rows: DataFrame, time: Column, ties: list[str], gap: int, in_rounds: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(rows that the cascade keeps among the affected ones, affected rows) after ``new_rows``
    arrive; ``history`` holds the new rows too."""
    r1 = history.join(_keys(new_rows, PHONE_KEY), list(PHONE_KEY), "left_semi")
    ids = _keys(r1.unionByName(new_rows), ID_KEY)
    r2 = history.join(ids, list(ID_KEY), "left_semi")
    r3 = history.join(_keys(r2, PHONE_KEY), list(PHONE_KEY), "left_semi")
    pass_one = cooldown_keep(r3, PHONE_KEY, time, ties, "task_id", gap, in_rounds)
    pass_one = pass_one.join(r2.select("task_id"), "task_id", "left_semi")
    return cooldown_keep(pass_one, ID_KEY, time, ties, "task_id", gap, in_rounds), r2


def revise_survivors(history: DataFrame, new_rows: DataFrame, config: CampaignConfig) -> tuple[DataFrame, DataFrame]:
    """(survivors among the affected rows, affected task ids) after ``new_rows`` arrive."""
    day = F.unix_date(F.col("apply_date"))
    kept, affected = revise_cascade(history, new_rows, day, ["apply_time"], config.cooldown_days)
    survivors = kept.where(F.col("apply_date") >= F.lit(config.campaign_start)).select(
        "task_id", F.col("credited_manager").alias("manager_id"), "apply_date"
    )
    return survivors, affected.select("task_id", "apply_date")


def application_cooldown_stream(
    spark: SparkSession,
    source: str,
    lookups: CampaignTables,
    store_root: str,
    checkpoint: str,
    config: CampaignConfig = DEFAULT,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``surviving_applications`` (task_id, manager_id, apply_date) equal to the
    batch cascade over every task received; QR codes, banks and applicants are fixed
    lookups from ``lookups``."""
    reader = spark.readStream.schema(schemas.TASKS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    tasks = reader.parquet(source)

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        tag = f"b{batch_id}"
        new_rows = (
            admitted_rows(batch, lookups, config)
            .where(F.col("credited_manager").isNotNull())
            .select(*HISTORY_COLUMNS)
            .dropDuplicates(["task_id"])
            .checkpoint()
        )
        store.append_log(session, store_root, HISTORY, new_rows, tag)
        history = distinct_by_id(store.read_log(session, store_root, HISTORY, HISTORY_SCHEMA), "task_id")
        survivors, affected = revise_survivors(history, new_rows, config)
        survivors = survivors.checkpoint()
        store.upsert(session, store_root, SURVIVORS, survivors, ["task_id"], "apply_date", removed=affected, tag=tag)

    writer = tasks.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stored_survivors(spark: SparkSession, store_root: str) -> DataFrame:
    schema = "task_id bigint, manager_id bigint, apply_date date"
    return store.stored(spark, store_root, SURVIVORS, schema).select("task_id", "manager_id", "apply_date")
