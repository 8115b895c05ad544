"""Session settings the campaign jobs are tuned for, and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on. AQE re-plans joins from runtime sizes (a broadcast only
# when the measured side is small) and splits skewed shuffle partitions; timestamps
# are zone-less, so the session zone only matters for display.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (seen filing ids, per-phone holders) lives in RocksDB, off heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "campaignlens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep state write below this folder, so the data survives
    the loss of any executor. It must be set by whoever runs the job.
    """
    # The setting itself, where there is one: Spark's own subfolder differs in every session,
    # and a restarted job must find what it had stored.
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return path.rstrip("/")
