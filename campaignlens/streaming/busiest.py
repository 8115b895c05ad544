"""The busiest filing addresses of a stream, from a summary of fixed size.

The summary holds at most ``SIZE`` addresses with counts. A micro-batch's own counts are added;
when more addresses than ``SIZE`` are left, the largest count that has no room is taken off all
of them. What is taken off one address is so taken off ``SIZE`` others too, which bounds the
error of every count by the number of rows divided by ``SIZE + 1``, for any order of rows and any
division into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campaignlens.config import DEFAULT, CampaignConfig
from campaignlens.functions import columns as C
from campaignlens.plans.base import campaign_filing_rows
from campaignlens.sources import sinks
from campaignlens.streaming import store
from campaignlens.streaming.filings import read_filings_stream

SUMMARY, SCHEMA = "busiest_addresses", "address string, uses bigint"
SIZE = 1000


def merge_counts(summary: DataFrame, counts: DataFrame, size: int = SIZE) -> DataFrame:
    """A summary with further counts added. The row without an address counts all rows."""
    merged = summary.unionByName(counts).groupBy("address").agg(F.sum("uses").alias("uses"))
    total = merged.where("address is null")
    # One more than the summary may keep: a number of rows that does not grow with the data.
    largest = merged.where("address is not null").orderBy(F.desc("uses"), "address").limit(size + 1).collect()
    taken = largest[size].uses if len(largest) > size else 0
    kept = [(row.address, row.uses - taken) for row in largest[:size] if row.uses > taken]
    return total.unionByName(summary.sparkSession.createDataFrame(kept, SCHEMA))


def busiest_addresses_stream(
    spark: SparkSession,
    source: str,
    store_root: str,
    checkpoint: str,
    config: CampaignConfig = DEFAULT,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the summary of addresses of campaign filings current. Repeated rows count each time."""
    filings = campaign_filing_rows(read_filings_stream(spark, source, files_per_batch), config)

    def merge(batch: DataFrame, batch_id: int) -> None:
        session, run = batch.sparkSession, f"b{batch_id}"
        # A batch that was committed before a stop is not counted again.
        if not sinks.commits(session, store_root).where(F.col("run") == run).isEmpty():
            return
        counts = batch.groupBy("address").agg(F.count(F.lit(1)).alias("uses")).persist()
        try:
            total = counts.agg(F.lit(None).cast("string").alias("address"), F.coalesce(F.sum("uses"), F.lit(0)).alias("uses"))
            summary = merge_counts(store.stored(session, store_root, SUMMARY, SCHEMA), counts.unionByName(total))
            sinks.publish(session, store_root, {SUMMARY: summary}, run=run)
        finally:
            counts.unpersist()

    writer = filings.where(C.countable_address("address")).select("address").writeStream
    writer = writer.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stored_busiest_addresses(spark: SparkSession, store_root: str, share: float = 0.001) -> DataFrame:
    """Addresses with more than ``share`` of all counted filings. Counts are at most a thousandth
    of all filings too low, so every address with twice that share is listed."""
    summary = store.stored(spark, store_root, SUMMARY, SCHEMA)
    rows = summary.where("address is null").agg(F.max("uses")).first()[0] or 0
    return summary.where(F.col("address").isNotNull() & (F.col("uses") > rows * share))
