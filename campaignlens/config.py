"""Campaign parameters.

Every rule of the campaign reads its thresholds, dates and labels from one frozen
:class:`CampaignConfig`, so a weekly run, a monthly run or a what-if analysis is a
different config value rather than an edited script.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass, field, replace


# Display text of QR-code labels (code -> text); other codes are shown as their digits.
QR_LABEL_TEXT = {
    0: "其他",       # other
    1: "个人",       # personal
    2: "商家",       # merchant
    3: "银行资料",   # bank material
    4: "渠道",       # channel
    5: "老客户",     # existing customer (referral)
}

# Display text of survey status codes; other codes are shown as their digits.
SURVEY_STATUS_TEXT = {
    4: "调查完成",   # survey completed
    5: "调查拒绝",   # survey rejected
}

# Source channel of an application: through a QR code, or directly in the app.
QR_CHANNEL_TEXT = "二维码"
APP_CHANNEL_TEXT = "APP"

# Peak-season answers that say nothing: minus one, zero, every month, every month plus zero.
REJECTED_SEASON_ANSWERS = (
    "-1",
    "0",
    "1,2,3,4,5,6,7,8,9,10,11,12",
    "0,1,2,3,4,5,6,7,8,9,10,11,12",
)

# Address texts that stand for "no address" and are never counted as uses.
JUNK_ADDRESSES = ("null", "undefined")


@dataclass(frozen=True)
class Milestone:
    """A QR-code milestone: the ``nth`` valid application of a code with ``label`` in a month."""

    name: str
    label: int
    nth: int
    weight: float


@dataclass(frozen=True)
class CampaignConfig:
    """All literals of the campaign rules, with the values of the autumn 2019 campaign."""

    history_start: dt.date = dt.date(2019, 9, 1)
    campaign_start: dt.date = dt.date(2019, 9, 20)
    window_start: dt.date = dt.date(2019, 12, 16)
    window_end: dt.date = dt.date(2019, 12, 22)

    admitted_state: int = 5
    village_bank_marker: str = "村镇银行"   # "village bank", part of a participating bank's name
    retired_bank_marker: str = "已废弃"     # "retired", marks a bank no longer in use
    test_customer_marker: str = "测试"      # "test", marks a test applicant
    bank_sentinel: int = -9999
    creator_sentinel: str = "-1"
    app_data_source: str = "0"

    cooldown_days: int = 100
    burst_seconds: int = 180
    min_survey_seconds: int = 300
    min_completion: float = 0.95
    max_address_uses: int = 8
    finished_statuses: tuple = (4, 5)

    place_metres: float = 50.0        # filings this close together were made at one place
    spelling_share: float = 0.6       # character pairs that two spellings of an address share
    max_roster_edits: int = 2         # typing slips in account and name together
    funnel_days: int = 30             # time from a filing to the steps that follow from it
    core_links: int = 4               # links each member of a dense group has within it
    min_level_days: int = 7           # shortest stretch of days with a level of its own
    level_penalty: float = 10.0       # what a further level must save, in variances of the series

    filing_points: float = 1.0
    application_points: float = 3.0
    survey_points: float = 4.0
    channel: Milestone = field(default_factory=lambda: Milestone("channels", 4, 2, 2.5))
    referral: Milestone = field(default_factory=lambda: Milestone("referrals", 5, 3, 2.5))

    decode_identity: bool = True

    def with_window(self, start: dt.date | str, end: dt.date | str) -> "CampaignConfig":
        """The same rules over another inclusive report window."""
        return replace(self, window_start=_as_date(start), window_end=_as_date(end))

    def for_month(self, year: int, month: int) -> "CampaignConfig":
        """The same rules with the window set to one calendar month."""
        last = calendar.monthrange(year, month)[1]
        return self.with_window(dt.date(year, month, 1), dt.date(year, month, last))

    @property
    def rules_key(self) -> "CampaignConfig":
        """This config with the report window reset: results that depend only on the
        rules, not on the window, are shared across windows under this key."""
        return replace(self, window_start=CampaignConfig.window_start, window_end=CampaignConfig.window_end)

    @property
    def whole_campaign(self) -> "CampaignConfig":
        """The window from the campaign start through 2019-12-29, the campaign's 100 days."""
        return self.with_window(self.campaign_start, dt.date(2019, 12, 29))


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


DEFAULT = CampaignConfig()
