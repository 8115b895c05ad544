"""Intermediate tables in the cluster's shared folder.

A written table cuts the lineage, survives the loss of any executor and is read back with
only the columns a step needs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from campaignlens.session import shared_work_dir


def run_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder for this run, below ``spark.checkpoint.dir``."""
    return f"{shared_work_dir(spark)}/llm/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return the stored table."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
