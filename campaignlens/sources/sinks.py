"""Versioned, commit-marked report outputs.

A report folder is never overwritten in place. Every write lands in a fresh
``<root>/<report>/as_of=<date>/version=<id>/`` folder and becomes visible only when a
commit record naming all reports of the write is appended to ``<root>/_commits``.
Readers take, per report and ``as_of``, the latest committed version. So:

* a rerun for one date replaces that date only; other dates, and other reports of the
  same date, stay as they were;
* a job stopped midway leaves either the previous complete bundle or the new one,
  never a mix (uncommitted versions are invisible);
* nothing is deleted: old versions stay on disk until a retention job removes them.

All folders live on the shared file system (``spark.checkpoint.dir`` or a path the
caller gives), so the outputs survive the loss of any executor.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from campaignlens.sources.display import with_display_headers

COMMITS = "_commits"
# Delimited text that reads back as written: surrounding spaces, quotes, backslashes and
# line breaks survive, and a null (\N) differs from an empty text.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
COMMIT_SCHEMA = StructType(
    [
        StructField("as_of", DateType(), True),
        StructField("version", StringType(), True),
        StructField("reports", StringType(), True),
        StructField("run", StringType(), True),
        StructField("committed_at", TimestampType(), True),
    ]
)


def new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


EPOCH_DAY = dt.date(1970, 1, 1)  # stamp of outputs that are not tied to a date


# Display order of reports: sorted just before they are written (a range-partitioned
# sort; every sorted report has one row per manager-day, roster member or bank).
REPORT_ORDER = {
    "weekly_scorecard": ["day", "bank_name", "manager_name"],
    "monthly_scorecard": ["day", "bank_name", "manager_name"],
    "manager_totals": ["bank_name", "manager_name"],
    "manager_leaderboard": ["bank_name", "rank_in_bank"],
    "bank_leaderboard": ["rank", "bank_name"],
}


def sort_report(df: DataFrame, report: str) -> DataFrame:
    """Order a report for display (scorecards by day, leaderboards by bank)."""
    order = [c for c in REPORT_ORDER.get(report, []) if c in df.columns]
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]) if order else df


def write_version(
    df: DataFrame, root: str, report: str, as_of: dt.date | None, version: str, fmt: str = "parquet",
    headers: dict[str, str] | None = None, as_of_col: str | None = None, drop_as_of_col: bool = False,
) -> None:
    """Append one report as a new version (not yet visible) under
    ``<root>/<report>/as_of=<date>/version=<version>/``.

    ``as_of_col`` names a date column that spreads the rows over several dates in one
    write (an upsert touching several days, or several report windows); otherwise every
    row is stamped ``as_of``. ``drop_as_of_col`` leaves that column out of the rows.
    """
    out = df if as_of_col else sort_report(df, report)
    out = with_display_headers(out, headers) if headers else out
    if as_of_col:
        out = out.withColumn("as_of", F.col(as_of_col).cast("date")).withColumn("version", F.lit(version))
        if drop_as_of_col:
            out = out.drop(as_of_col)
        writer = out.write.mode("append").partitionBy("as_of", "version").format(fmt)
        target = f"{root}/{report}"
    else:
        # One date: write the version folder itself, so an empty result still leaves a
        # file carrying the schema.
        writer = out.write.mode("errorifexists").format(fmt)
        target = f"{root}/{report}/as_of={(as_of or EPOCH_DAY).isoformat()}/version={version}"
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS, emptyValue='""')
    writer.save(target)


def read_version(
    spark: SparkSession, root: str, report: str, as_of: dt.date | None, version: str, fmt: str = "parquet"
) -> DataFrame:
    """The rows of one written version (committed or not) of one date."""
    stored = _read_report(spark, root, report, fmt)
    if stored is None:
        raise FileNotFoundError(f"no written version of {report} under {root}")
    return stored.where((F.col("as_of") == F.lit(as_of or EPOCH_DAY)) & (F.col("version") == version)).drop(
        "as_of", "version"
    )


def read_version_dates(spark: SparkSession, root: str, report: str, version: str, fmt: str = "parquet") -> DataFrame:
    """The rows of one written version over all its dates, with ``as_of``."""
    stored = _read_report(spark, root, report, fmt)
    if stored is None:
        raise FileNotFoundError(f"no written version of {report} under {root}")
    return stored.where(F.col("version") == version).drop("version")


def _read_report(spark: SparkSession, root: str, report: str, fmt: str = "parquet") -> DataFrame | None:
    """Every written version of a report, or None when it has no data files yet."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS, emptyValue="")
    try:
        stored = reader.option("basePath", f"{root}/{report}").load(f"{root}/{report}")
    except AnalysisException as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    return stored.withColumn("as_of", F.col("as_of").cast("date")).withColumn("version", F.col("version").cast("string"))


def commit(
    spark: SparkSession, root: str, as_of: dt.date | list[dt.date] | None, version: str, reports: list[str],
    run: str = "",
) -> None:
    """Make a version visible: append its commit records (one new file, written whole)."""
    dates = as_of if isinstance(as_of, list) else [as_of or EPOCH_DAY]
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    records = [(d, version, ",".join(reports), run, now) for d in dates]
    spark.createDataFrame(records, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/{COMMITS}")


def publish(
    spark: SparkSession,
    root: str,
    reports: dict[str, DataFrame],
    as_of: dt.date | None = None,
    run: str = "",
    fmt: str = "parquet",
    headers: dict[str, dict[str, str]] | None = None,
) -> str:
    """Write several reports as one bundle for ``as_of`` and commit them together."""
    version = new_version()
    for name, df in reports.items():
        write_version(df, root, name, as_of, version, fmt, (headers or {}).get(name))
    commit(spark, root, as_of, version, list(reports), run)
    return version


def commits(spark: SparkSession, root: str) -> DataFrame:
    """All commit records under ``root`` (empty when nothing was committed yet)."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(f"{root}/{COMMITS}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):  # any other failure must not look like an empty store
            raise
        return spark.createDataFrame([], COMMIT_SCHEMA)


def latest_commits(spark: SparkSession, root: str) -> DataFrame:
    """Per ``as_of`` and report, the latest committed version."""
    w = Window.partitionBy("as_of", "report").orderBy(F.desc("committed_at"), F.desc("version"))
    return (
        commits(spark, root)
        .withColumn("report", F.explode(F.split("reports", ",")))
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("as_of", "report", "version", "run")
    )


def read_published(spark: SparkSession, root: str, report: str, fmt: str = "parquet") -> DataFrame | None:
    """The committed rows of one report, every ``as_of``, with an ``as_of`` column
    (None when the report has no data files at all)."""
    latest = latest_commits(spark, root).where(F.col("report") == report)
    stored = _read_report(spark, root, report, fmt)
    if stored is None:
        return None
    return stored.join(F.broadcast(latest.select("as_of", "version")), ["as_of", "version"], "left_semi").drop("version")


def read_all_committed(spark: SparkSession, root: str, report: str, fmt: str = "parquet") -> DataFrame:
    """Every committed version of a report (an append-only log such as a history
    table), with ``as_of``; uncommitted versions are left out."""
    done = commits(spark, root).where(F.array_contains(F.split("reports", ","), report)).select("as_of", "version")
    stored = _read_report(spark, root, report, fmt)
    if stored is None:
        return None
    return stored.join(done.distinct(), ["as_of", "version"], "left_semi").drop("version")


def has_commits(spark: SparkSession, root: str, report: str) -> bool:
    """Whether any version of ``report`` was committed under ``root``."""
    found = commits(spark, root).where(F.array_contains(F.split("reports", ","), report)).limit(1).count()
    return found > 0


def stored_counts(spark: SparkSession, root: str, reports: list[str]) -> DataFrame:
    """Rows stored per (as_of, report) in the committed versions; a committed report with
    no rows counts 0."""
    counts = spark.createDataFrame([], "as_of date, rows bigint, report string")
    for r in reports:
        stored = read_published(spark, root, r)
        if stored is not None:
            per_date = stored.groupBy("as_of").agg(F.count(F.lit(1)).alias("rows")).withColumn("report", F.lit(r))
            counts = counts.unionByName(per_date)
    present = (
        latest_commits(spark, root)
        .select("as_of", "report")
        .where(F.col("report").isin(*reports))
    )
    return present.join(counts, ["as_of", "report"], "left").select(
        "as_of", "report", F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows")
    )
