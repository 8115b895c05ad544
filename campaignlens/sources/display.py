"""Display headers of the exported reports.

Reports are computed with English snake_case columns; spreadsheets handed to the
banks carry these Chinese headers instead. Each mapping lists a report's columns in
their natural order with the header printed for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Application lists (audit and detail).
APPLICATION_HEADERS = {
    "bank_name": "银行名称",
    "customer_name": "客户姓名",
    "id_card": "身份证号",
    "mobile": "联系方式",
    "marketing_manager": "营销客户经理",
    "handling_manager": "主办客户经理",
    "source_channel": "客户来源（APP/二维码）",
    "qr_name": "二维码名称",
    "qr_label": "二维码标签",
    "product_name": "申请产品名称",
    "apply_date": "申请时间",
    "m_state": "申请进度",
    "rec_amount": "申请预授信额度",
    "qrcode": "二维码id",
    "cooldown_ok": "同一百天保留",
    "year": "申请年份",
    "month": "申请月份",
}

# Survey lists (audit, finished surveys and detail).
SURVEY_HEADERS = {
    "bank_name": "银行名称",
    "customer_name": "客户姓名",
    "id_card": "身份证号",
    "mobile": "联系方式",
    "loan_apply_id": "贷款申请编码",
    "product_name": "产品名称",
    "marketing_manager": "营销客户经理",
    "handling_manager": "主办客户经理",
    "completion": "调查完成度",
    "minutes": "调查耗时（分）",
    "finished_at": "调查完成时间",
    "status": "调查状态",
    "cooldown_ok": "同一百天保留",
    "duration_ok": "调查耗时是否大于5分钟",
    "completion_ok": "调查完成度是否大于95%",
}

# Filing lists (audit and detail).
FILING_HEADERS = {
    "bank_name": "银行名称",
    "manager_name": "客户经理",
    "account": "客户经理账号",
    "customer_name": "客户姓名",
    "created_at": "创建时间",
    "season": "淡旺季",
    "phone": "手机号",
    "address": "信息位置",
    "burst_ok": "是否满足建档三分钟",
    "is_first": "是否为第一条建档记录",
    "season_ok": "是否淡旺季剔除",
    "address_ok": "地址是否有效",
    "address_uses": "地址重复次数",
}

# Words printed for a rule's verdict: true, false, null. The header of the season column
# asks whether the filing is rejected for its season answer, so its words are reversed.
VERDICT_WORDS = {
    "cooldown_ok": ("保留", "剔除", None),
    "duration_ok": ("是", "否", None),
    "completion_ok": ("是", "否", None),
    "is_first": ("是", "否", None),
    "address_ok": ("是", "否", None),
    "burst_ok": ("是", "否", "不满足第一次建档已剔除"),
    "season_ok": ("否", "是", None),
}

# Daily scorecards.
SCORECARD_HEADERS = {
    "day": "日期",
    "bank_id": "银行ID",
    "bank_name": "银行名称",
    "account": "客户经理账号",
    "manager_name": "客户经理姓名",
    "points": "当日积分",
    "filings": "客户建档数",
    "channels": "有效渠道铺设数",
    "referrals": "老客户转介绍数",
    "applications": "客户申请准入数",
    "surveys": "客户调查通过数",
}

# Roster totals and the manager leaderboard.
MANAGER_HEADERS = {
    "bank_name": "银行名称",
    "manager_name": "客户经理名称",
    "account": "客户经理账号",
    "points": "累计积分",
    "overall_rank": "整体排名",
    "rank_in_bank": "行内排名",
    "filings": "客户建档数合计",
    "applications": "客户申请准入数合计",
    "surveys": "客户调查通过数合计",
}

# Bank leaderboard.
BANK_HEADERS = {
    "bank_name": "银行名称",
    "points": "总积分",
    "mean_points": "平均积分",
    "rank": "排名",
    "managers": "客户经理数量",
    "filings": "客户建档数合计",
    "applications": "客户申请准入数合计",
    "surveys": "客户调查完成数",
}

# QR-code months.
QR_MONTH_HEADERS = {
    "bank_name": "银行名称",
    "manager_name": "客户经理",
    "account": "客户经理账号",
    "qrcode": "二维码id",
    "qr_name": "二维码名称",
    "qr_label": "二维码标签",
    "year": "申请年份",
    "month": "申请月份",
    "applications": "申请量",
    "valid_applications": "有效申请量",
}

# Roster spreadsheet columns.
ROSTER_HEADERS = {
    "bank_id": "银行ID",
    "bank_name": "银行名称",
    "manager_id": "客户经理ID",
    "manager_name": "客户经理名称",
    "account": "客户经理账号",
}

REPORT_HEADERS = {
    "application_audit": APPLICATION_HEADERS,
    "valid_application_detail": APPLICATION_HEADERS,
    "qr_month_applications": APPLICATION_HEADERS,
    "survey_audit": SURVEY_HEADERS,
    "finished_surveys": SURVEY_HEADERS,
    "valid_survey_detail": SURVEY_HEADERS,
    "filing_audit": FILING_HEADERS,
    "valid_filing_detail": FILING_HEADERS,
    "weekly_scorecard": SCORECARD_HEADERS,
    "monthly_scorecard": SCORECARD_HEADERS,
    "manager_totals": MANAGER_HEADERS,
    "manager_leaderboard": MANAGER_HEADERS,
    "final_campaign_standings": MANAGER_HEADERS,
    "bank_leaderboard": BANK_HEADERS,
    "qr_month_qualification": QR_MONTH_HEADERS,
    "roster": ROSTER_HEADERS,
}


def verdict_words(column: str) -> Column:
    """A rule's verdict as reviewers read it."""
    passed, failed, missing = VERDICT_WORDS[column]
    return F.when(F.col(column), passed).when(~F.col(column), failed).otherwise(F.lit(missing).cast("string"))


def with_display_headers(df: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Rename columns to their display headers and write rule verdicts as words (columns
    without a header keep name and value)."""
    return df.select(
        *[
            (verdict_words(c) if c in headers and c in VERDICT_WORDS else F.col(c)).alias(headers.get(c, c))
            for c in df.columns
        ]
    )
