"""Column expressions used by the campaign rules.

All are built-in Spark expressions, so they run inside whole-stage code generation
and never leave the JVM. None of them raises on dirty values: malformed text becomes
null, which the rules then treat as a failed check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaignlens import config as cfg


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-less timestamp."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


# Standard Base64: groups of four alphabet characters, '=' padding only at the end,
# nothing else (no white space, no line breaks, no missing padding).
STRICT_BASE64 = r"\A(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Exact seconds (with microseconds, as a decimal) from ``start`` to ``end``.

    Subtracting zone-less timestamps gives a day-time interval without consulting any
    time zone, so the result is plain wall-clock arithmetic (``timestamp_diff`` would go
    through the session zone and shift times inside a daylight-saving gap)."""
    return (col(end) - col(start)).cast("interval second").cast("decimal(38,6)")


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor(elapsed_seconds(start, end)).cast("bigint")


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds from 1970-01-01 to a zone-less timestamp, rounded down."""
    return whole_seconds_between(epoch_ntz(), ts)


def cut_to_seconds(ts: str | Column) -> Column:
    """Drop the fraction of a second (never rounds), keeping the zone-less type."""
    whole = epoch_seconds(ts).cast("decimal(18,6)")
    return epoch_ntz() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), whole)


def parse_id_text(text: str | Column, drop_decimal_zero: bool = True) -> Column:
    """Read an id stored as text: surrounding spaces removed, one trailing '.0' dropped
    (ids exported through a float), then a 64-bit integer; anything else is null."""
    t = F.trim(col(text))
    if drop_decimal_zero:
        t = F.regexp_replace(t, r"\.0$", "")
    return t.try_cast("bigint")


def decode_base64_text(text: str | Column) -> Column:
    """Strict standard Base64 to UTF-8 text; null for null, malformed or non-UTF-8 values."""
    c = col(text)
    decoded = F.try_validate_utf8(F.unbase64(c).cast("string"))
    return F.when(c.rlike(STRICT_BASE64), decoded)


def decode_mixed(text: str | Column, plain_prefix: str = "1") -> Column:
    """Phones stored either plain (starting with ``plain_prefix``) or Base64-encoded."""
    c = col(text)
    return F.when(c.startswith(plain_prefix), c).otherwise(decode_base64_text(c))


def mobile_number(phone: str | Column) -> Column:
    """The mobile number behind a stored phone text, however it is spelled: Base64-encoded,
    with full-width digits, white space or a leading +86. Null when no such number remains."""
    c = col(phone)
    text = F.when(c.startswith("1"), c).otherwise(F.coalesce(decode_base64_text(c), c))
    text = F.translate(text, "０１２３４５６７８９", "0123456789")
    text = F.regexp_replace(F.regexp_replace(text, r"\p{IsWhite_Space}", ""), r"\A\+86", "")
    return F.when(text.rlike(r"\A1[0-9]{10}\z"), text)


def code_text(code: str | Column, mapping: Mapping[int, str]) -> Column:
    """Display text of an integer code; unknown codes as their digits, null stays null."""
    c = col(code)
    expr = None
    for key, text in mapping.items():
        expr = F.when(c == key, F.lit(text)) if expr is None else expr.when(c == key, F.lit(text))
    return expr.otherwise(c.cast("string"))


def qr_label_text(label: str | Column) -> Column:
    return code_text(label, cfg.QR_LABEL_TEXT)


def survey_status_text(status: str | Column) -> Column:
    return code_text(status, cfg.SURVEY_STATUS_TEXT)


def source_channel(qrcode: str | Column) -> Column:
    """'二维码' (QR code) when the application came through a code, else 'APP'."""
    return F.when(col(qrcode).isNotNull(), F.lit(cfg.QR_CHANNEL_TEXT)).otherwise(F.lit(cfg.APP_CHANNEL_TEXT))


def credited_manager(qrcode: str | Column, qr_owner: str | Column, task_user: str | Column) -> Column:
    """The code's owner when the application came through a code (null for an unknown or
    ownerless code), else the task's own manager. Deliberately not a ``coalesce``."""
    return F.when(col(qrcode).isNotNull(), col(qr_owner)).otherwise(col(task_user))


def preferred_phone(override: str | Column, phone: str | Column) -> Column:
    return F.coalesce(col(override), col(phone))


def contains_text(name: str | Column, text: str) -> Column:
    """Exact substring test; null for a null name (so both inclusion and exclusion fail)."""
    return F.instr(col(name), text) > 0


def village_bank(name: str | Column, config: cfg.CampaignConfig = cfg.DEFAULT) -> Column:
    """Name marks a village bank (retired ones included)."""
    return contains_text(name, config.village_bank_marker)


def active_village_bank(name: str | Column, config: cfg.CampaignConfig = cfg.DEFAULT) -> Column:
    """Village bank that is not retired; a null name is neither."""
    return village_bank(name, config) & ~contains_text(name, config.retired_bank_marker)


def season_ok(season: str | Column, rejected: Sequence[str] = cfg.REJECTED_SEASON_ANSWERS) -> Column:
    """A real peak-season answer: present and not one of the say-nothing answers."""
    c = col(season)
    return c.isNotNull() & ~c.isin(*rejected)


def countable_address(address: str | Column) -> Column:
    c = col(address)
    return c.isNotNull() & ~c.isin(*cfg.JUNK_ADDRESSES)


def in_window(day: str | Column, config: cfg.CampaignConfig) -> Column:
    return col(day).between(F.lit(config.window_start), F.lit(config.window_end))


def weighted_score(weights: Mapping[str, float]) -> Column:
    """Linear combination of metric columns, as a double."""
    total = None
    for name, weight in weights.items():
        term = F.col(name).cast("double") * F.lit(float(weight))
        total = term if total is None else total + term
    return total
