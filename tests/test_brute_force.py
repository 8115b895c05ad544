"""Reports without an exact SQL statement, checked against brute force or exact values."""

import base64
import binascii

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from campaignlens.config import DEFAULT
from campaignlens.plans import base, identity, quality, surveys
from campaignlens.sources.tables import CampaignTables


def strict_decode(value):
    if value is None:
        return None
    try:
        raw = base64.b64decode(value.encode("ascii"), validate=True)
        if base64.b64encode(raw).decode("ascii") != value and len(value) % 4:
            return None
        return raw.decode("utf-8")
    except (binascii.Error, UnicodeDecodeError, UnicodeEncodeError, ValueError):
        return None


def union_find_groups(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for applicant_id, _, _ in rows:
        parent[applicant_id] = applicant_id
    first_holder = {}
    for applicant_id, mobile, id_card in rows:
        for kind, text in (("m", mobile), ("i", id_card)):
            if text:
                holder = first_holder.setdefault((kind, text), applicant_id)
                a, b = find(holder), find(applicant_id)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    members = {}
    for applicant_id, _, _ in rows:
        members.setdefault(find(applicant_id), []).append(applicant_id)
    out = {}
    for group in members.values():
        for applicant_id in group:
            out[applicant_id] = (min(group), len(group))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_groups_equal_union_find(spark, data_dir, scale):
    table = pq.read_table(f"{data_dir}/{scale}/applicants.parquet").to_pylist()
    rows = [(r["id"], strict_decode(r["mobile"]), strict_decode(r["id_card"])) for r in table]
    want = union_find_groups(rows)
    got = {
        r.applicant_id: (r.group_id, r.group_size)
        for r in identity.applicant_identity_groups(CampaignTables(spark, f"{data_dir}/{scale}")).collect()
    }
    assert got == want
    assert any(size > 1 for _, size in want.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_decode_matches_python_codec(spark, data_dir, scale):
    table = pq.read_table(f"{data_dir}/{scale}/applicants.parquet").to_pylist()
    want = {r["id"]: (strict_decode(r["id_card"]), strict_decode(r["mobile"])) for r in table}
    got = {
        r.id: (r.id_card_text, r.mobile_text)
        for r in base.applicant_identity_decode(CampaignTables(spark, f"{data_dir}/{scale}")).collect()
    }
    assert got == want


def test_approx_distinct_applicants_within_five_percent(spark, data_dir):
    tables = CampaignTables(spark, f"{data_dir}/sf0.1")
    approx = quality.approx_distinct_applicants_by_bank_month(tables)
    exact = (
        base.admitted_tasks(tables)
        .groupBy("bank_id", F.year("apply_date").alias("year"), F.month("apply_date").alias("month"))
        .agg(F.count_distinct("customer_id").alias("exact"))
    )
    joined = approx.join(exact, ["bank_id", "year", "month"], "full").collect()
    assert joined
    for r in joined:
        assert r.applicants is not None and r.exact is not None
        assert abs(r.applicants - r.exact) <= 0.05 * r.exact


def test_approx_survey_quantiles_within_one_percent_of_rank(spark, data_dir):
    tables = CampaignTables(spark, f"{data_dir}/sf0.1")
    got = {r.bank_name: r for r in surveys.approx_survey_minutes_quantiles(tables).collect()}
    rows = surveys.finished_surveys(tables, DEFAULT.whole_campaign).where(F.col("minutes").isNotNull())
    per_bank = {}
    for r in rows.select("bank_name", "minutes").collect():
        per_bank.setdefault(r.bank_name, []).append(r.minutes)
    assert set(got) == set(per_bank)
    for bank, values in per_bank.items():
        values.sort()
        n = len(values)
        assert got[bank].surveys == n
        slack = max(1, int(0.01 * n))
        for q, value in ((0.5, got[bank].median_minutes), (0.9, got[bank].p90_minutes)):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack + 1


def test_activity_funnel_agrees_with_daily_counts(spark, data_dir):
    from campaignlens.plans import applications, filings, scorecards

    tables = CampaignTables(spark, f"{data_dir}/odd")
    funnel = {(r.manager_id, r.day): r for r in scorecards.manager_activity_funnel(tables).collect()}
    for r in funnel.values():
        assert r.filings_raw >= r.filings_valid
        assert r.applications_raw >= r.applications_valid
        assert r.surveys_raw >= r.surveys_valid
    daily = {
        "filings_valid": filings.daily_filings(tables),
        "applications_valid": applications.daily_applications(tables),
        "surveys_valid": surveys.daily_surveys(tables),
    }
    for column, df in daily.items():
        metric = [c for c in df.columns if c not in ("manager_id", "day")][0]
        want = {(r.manager_id, r.day): r[metric] for r in df.collect()}
        got = {k: getattr(v, column) for k, v in funnel.items() if getattr(v, column)}
        assert got == want, column
