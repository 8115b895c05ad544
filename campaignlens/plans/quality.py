"""Data-quality counts and approximate dashboard figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.config import DEFAULT, CampaignConfig
from campaignlens.functions import columns as C
from campaignlens.plans.base import admitted_tasks
from campaignlens.sources.tables import CampaignTables


def _count(df: DataFrame, check: str, where: Column | None = None) -> DataFrame:
    rows = df if where is None else df.where(where)
    return rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(check).alias("check"), "rows")


def _repeats(df: DataFrame, check: str) -> DataFrame:
    """Rows beyond the first of each id (rows sharing an id are copies)."""
    per_id = df.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("rows")).select(
        F.lit(check).alias("check"), "rows"
    )


def _dangling(df: DataFrame, col: str, ref: DataFrame, ref_col: str, check: str, where: Column | None = None) -> DataFrame:
    rows = df.where(F.col(col).isNotNull())
    if where is not None:
        rows = rows.where(where)
    keys = ref.select(F.col(ref_col).alias(col)).where(F.col(col).isNotNull())
    return _count(rows.join(keys, col, "left_anti"), check)


def data_quality_report(tables: CampaignTables, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Offending rows per check: repeats, sentinels, dangling references and malformed
    values in the raw tables, reviewed before the campaign jobs run."""
    t, f = tables.tasks, tables.filings
    applicants = tables.applicants
    bad_encoding = (
        (F.col("id_card").isNotNull() & C.decode_base64_text("id_card").isNull())
        | (F.col("mobile").isNotNull() & C.decode_base64_text("mobile").isNull())
    )
    research_ids = t.select(F.col("research_apply_id").alias("research_id"))
    checks = [
        _repeats(t, "tasks_repeated"),
        _count(t, "tasks_bank_sentinel", F.col("bank_id") == config.bank_sentinel),
        _dangling(t, "qrcode", tables.qr_codes, "id", "tasks_unknown_qrcode"),
        _dangling(t, "customer_id", applicants, "id", "tasks_unknown_applicant"),
        _dangling(t, "bank_pro_id", tables.products, "id", "tasks_unknown_product"),
        _dangling(t, "bank_id", tables.banks, "id", "tasks_unknown_bank", F.col("bank_id") != config.bank_sentinel),
        _repeats(f, "filings_repeated"),
        _count(f, "filings_creator_sentinel", F.col("c_user") == config.creator_sentinel),
        _count(f, "filings_bad_bank_text", F.col("bank_id").isNotNull() & C.parse_id_text("bank_id").isNull()),
        _count(f, "filings_junk_address", F.col("real_address").isin("null", "undefined", "")),
        _count(applicants, "applicants_bad_encoding", bad_encoding),
        _dangling(tables.answers, "research_id", research_ids, "research_id", "answers_orphan"),
        _dangling(tables.photos, "research_id", research_ids, "research_id", "photos_orphan"),
        _dangling(tables.managers, "bank_id", tables.banks, "id", "managers_unknown_bank"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def approx_distinct_applicants_by_bank_month(
    tables: CampaignTables, config: CampaignConfig = DEFAULT, lg_registers: int = 14
) -> DataFrame:
    """Approximate distinct applicants per bank and month of admitted applications.

    Every group is one mergeable HyperLogLog sketch, partially aggregated per map task. The
    sketch keeps small groups as a list of hashes, so its estimate is exact for them, and
    has a standard error of about 0.8% with 2**14 registers."""
    rows = admitted_tasks(tables, config)
    return rows.groupBy("bank_id", F.year("apply_date").alias("year"), F.month("apply_date").alias("month")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_registers)), F.lit(0)).cast("double").alias("applicants")
    )
