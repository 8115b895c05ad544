"""Filing streams: daily counts per creator and the first filing of every phone.

Both read the raw filings as a file stream with the declared schema. Late rows (rows
of earlier days that arrive last) are never dropped: neither stream has a watermark,
so their state (the filing ids seen, the holder of each phone) is kept in the state
store for the life of the campaign. Each micro-batch's changed keys are merged into a
stored table that is partitioned by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campaignlens.config import DEFAULT, CampaignConfig
from campaignlens.plans.base import campaign_filing_rows
from campaignlens.sources import schemas
from campaignlens.streaming import store

COUNTS = "daily_filing_counts"
HOLDERS = "first_filing_per_phone"


def read_filings_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.FILINGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def daily_filing_counts_stream(
    spark: SparkSession,
    source: str,
    store_root: str,
    checkpoint: str,
    config: CampaignConfig = DEFAULT,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Campaign filing counts per creator (as stored; null is its own creator) and day,
    each filing id counted once however often it arrives."""
    rows = campaign_filing_rows(read_filings_stream(spark, source, files_per_batch), config)
    counts = (
        rows.dropDuplicates(["filing_id"])
        .groupBy("creator", F.col("c_day").alias("day"))
        .agg(F.count(F.lit(1)).alias("filings"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch.sparkSession, store_root, COUNTS, batch, ["creator", "day"], "day", tag=f"b{batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def first_filing_per_phone_stream(
    spark: SparkSession,
    source: str,
    store_root: str,
    checkpoint: str,
    config: CampaignConfig = DEFAULT,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """The holder of every phone: its earliest campaign filing (time, then id). A late,
    earlier filing replaces the holder; repeats change nothing."""
    rows = campaign_filing_rows(read_filings_stream(spark, source, files_per_batch), config)
    holders = (
        rows.where(F.col("phone").isNotNull())
        .groupBy("phone")
        .agg(F.min(F.struct("c_time", "filing_id", "creator")).alias("_h"))
        .select(
            "phone",
            F.col("_h.filing_id").alias("filing_id"),
            F.col("_h.creator").alias("creator"),
            F.col("_h.c_time").alias("c_time"),
            F.to_date("_h.c_time").alias("c_day"),
        )
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch.sparkSession, store_root, HOLDERS, batch, ["phone"], "c_day", tag=f"b{batch_id}")

    writer = holders.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stored_daily_filing_counts(spark: SparkSession, store_root: str) -> DataFrame:
    schema = "creator string, day date, filings bigint"
    return store.stored(spark, store_root, COUNTS, schema).select("creator", "day", "filings")


def stored_first_filings(spark: SparkSession, store_root: str) -> DataFrame:
    schema = "phone string, filing_id bigint, creator string, c_time timestamp_ntz, c_day date"
    return store.stored(spark, store_root, HOLDERS, schema).select("phone", "filing_id", "creator", "c_time")
