"""A stored weekly scorecard kept current while tasks and filings stream in.

Each micro-batch appends its raw rows to the history log of their table,
recomputes the window's scorecard with the batch rules over the logs (so look-back
rules see every row received), and merges into the stored scorecard only the
manager-days whose values changed; pairs that no longer score are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campaignlens.config import DEFAULT, CampaignConfig
from campaignlens.plans.scorecards import weekly_scorecard
from campaignlens.sources import schemas
from campaignlens.sources.tables import CampaignTables
from campaignlens.streaming import store

SCORECARD = "weekly_scorecard"
LOGS = {"tasks": "task_log", "filings": "filing_log"}
CARD_SCHEMA = (
    "day date, manager_id bigint, bank_id bigint, bank_name string, account string, manager_name string, "
    "points double, filings bigint, applications bigint, surveys bigint"
)
KEYS = ["manager_id", "day"]


def _logged_tables(spark: SparkSession, lookup_root: str, store_root: str) -> CampaignTables:
    overrides = {
        table: store.read_log(spark, store_root, log, schemas.RAW[table]) for table, log in LOGS.items()
    }
    return CampaignTables(spark, lookup_root, overrides)


def refresh_scorecard(spark: SparkSession, lookup_root: str, store_root: str, config: CampaignConfig, tag: str) -> None:
    """Recompute the window's scorecard from the logs and merge the changed rows."""
    fresh = weekly_scorecard(_logged_tables(spark, lookup_root, store_root), config).checkpoint()
    current = store.stored(spark, store_root, SCORECARD, CARD_SCHEMA)
    same = store.null_safe_keys(fresh, current, fresh.columns)
    changes = fresh.join(current, same, "left_anti")
    removed = current.join(fresh, store.null_safe_keys(current, fresh, KEYS), "left_anti").select(*KEYS)
    store.upsert(spark, store_root, SCORECARD, changes, KEYS, "day", removed=removed.select(*KEYS), tag=tag)


def scorecard_stream(
    spark: SparkSession,
    sources: dict[str, str],
    lookup_root: str,
    store_root: str,
    checkpoint: str,
    config: CampaignConfig = DEFAULT,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream the tables 'tasks' and 'filings' from their ``sources`` into the stored scorecard;
    the other tables are fixed lookups under ``lookup_root``. One query reads both, so that
    the scorecard has a single writer."""

    def read(table: str) -> DataFrame:
        reader = spark.readStream.schema(schemas.RAW[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        rows = reader.parquet(sources[table])
        return rows.select(F.struct(*rows.columns).alias(table))

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        for table, log in LOGS.items():
            rows = batch.where(F.col(table).isNotNull()).select(f"{table}.*")
            store.append_log(session, store_root, log, rows, f"{table}-b{batch_id}")
        refresh_scorecard(session, lookup_root, store_root, config, f"b{batch_id}")

    arrivals = read("tasks").unionByName(read("filings"), allowMissingColumns=True)
    writer = arrivals.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stored_scorecard(spark: SparkSession, store_root: str) -> DataFrame:
    cols = [c.split(" ")[0] for c in CARD_SCHEMA.split(", ")]
    return store.stored(spark, store_root, SCORECARD, CARD_SCHEMA).select(*cols)
