"""Declared schemas of the raw campaign tables.

Sources are always read with these schemas, never inferred, so a type drift in the
warehouse fails loudly at the scan instead of silently changing a join key.
"""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


L, S, I, B, D, TS = LongType(), StringType(), IntegerType(), BooleanType(), DoubleType(), TimestampNTZType()
MONEY = DecimalType(18, 2)

BANKS = _schema(("id", L), ("name", S))
PRODUCTS = _schema(("id", L), ("name", S))
QUESTIONS = _schema(
    ("xy_id", L), ("g_id", L), ("version_id", L), ("enable", I), ("is_required", B),
    ("is_entry", B), ("statement_type", I), ("group_enable", B),
)
MANAGERS = _schema(("id", L), ("user_name", S), ("bank_id", L), ("dot_id", L), ("account", S))
ROSTER = _schema(("bank_id", S), ("bank_name", S), ("manager_id", S), ("manager_name", S), ("account", S))
QR_CODES = _schema(("id", L), ("user_id", L), ("name", S), ("label", I), ("c_time", TS))
APPLICANTS = _schema(("id", L), ("bank_id", L), ("name", S), ("id_card", S), ("mobile", S))
TASKS = _schema(
    ("id", L), ("bank_id", L), ("dot_id", L), ("user_id", L), ("a_user_id", L), ("customer_id", L),
    ("customer_name", S), ("qrcode", L), ("pro_id", L), ("bank_pro_id", L), ("loan_apply_id", L),
    ("loan_apply_time", TS), ("m_state", I), ("rec_amount", MONEY), ("research_apply_id", L),
    ("research_apply_time", TS), ("research_over_time", TS), ("research_status", I), ("version_id", L),
)
ANSWERS = _schema(("id", L), ("r_id", L), ("research_id", L))
PHOTOS = _schema(("id", L), ("question_id", L), ("research_id", L))
HIDDEN_ITEMS = _schema(("id", L), ("task_id", L), ("xy_id", L), ("group_id", L))
FILINGS = _schema(
    ("id", L), ("name", S), ("bank_id", S), ("c_date", TS), ("c_user", S), ("id_card", S),
    ("customer_owner_id", S), ("mobile_phone", S), ("extentive52", S), ("extentive45", S),
    ("data_source", S), ("longitude", D), ("latitude", D), ("real_address", S),
)
FILING_VISITS = _schema(("filing_id", L), ("mobile", S), ("longitude", D), ("latitude", D), ("address", S))
SIGNUPS = _schema(("id", L), ("bank_name", S), ("manager_name", S), ("account", S), ("c_time", TS))

RAW = {
    "banks": BANKS,
    "products": PRODUCTS,
    "questions": QUESTIONS,
    "managers": MANAGERS,
    "roster": ROSTER,
    "qr_codes": QR_CODES,
    "applicants": APPLICANTS,
    "tasks": TASKS,
    "answers": ANSWERS,
    "photos": PHOTOS,
    "hidden_items": HIDDEN_ITEMS,
    "filings": FILINGS,
    "filing_visits": FILING_VISITS,
    "signups": SIGNUPS,
}

# Tables whose size does not grow with activity (configuration data). Joins may
# broadcast them without a runtime size check; every other table is left to AQE.
FIXED_TABLES = frozenset({"banks", "products", "questions"})
