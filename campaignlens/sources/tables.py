"""Scans of the raw campaign tables.

:class:`CampaignTables` reads each table once per instance with its declared schema.
Reports take a ``CampaignTables`` and derive everything from it, so the same instance
handed to several reports lets Spark reuse identical scans and exchanges in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.sources import schemas


def load_table(spark: SparkSession, location: str, schema) -> DataFrame:
    """Scan one Parquet table with a declared schema (filters and projections push down)."""
    return spark.read.schema(schema).parquet(location)


class CampaignTables:
    """The raw tables of one warehouse folder, ``<root>/<name>.parquet``.

    Tables that may hold exact repeated rows (tasks, filings) are exposed raw; use
    :meth:`distinct_by_id` after filtering, which is valid because rows sharing an id
    are copies, and is cheaper than de-duplicating the unfiltered table.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = dict(overrides or {})
        self.memo: dict = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, f"{self.root}/{name}.parquet", schemas.RAW[name])
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.RAW:
            return self.table(name)
        raise AttributeError(name)

    def remember(self, key, build):
        """Build a derived DataFrame once per instance (same object -> shared plan nodes)."""
        if key not in self.memo:
            self.memo[key] = build()
        return self.memo[key]

    def dimension(self, name: str) -> DataFrame:
        """A fixed-size table, marked for broadcast (its size does not grow with activity)."""
        df = self.table(name)
        return F.broadcast(df) if name in schemas.FIXED_TABLES else df


def distinct_by_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per id; rows that share an id are exact copies, so any one is kept."""
    return df.dropDuplicates([id_col])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove repeated rows of a projection that includes the row id.

    Equivalent to :func:`distinct_by_id` for tables whose rows sharing an id are
    copies, and better when the result feeds several branches of one plan: the
    grouping keys cannot be pruned differently per branch, so every branch reads one
    shared exchange instead of scanning and de-duplicating the source again."""
    return df.distinct()
