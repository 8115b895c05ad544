"""Reference statements (DuckDB dialect) of the core reports.

Each constant is one statement over the raw tables registered as views under their
own names. They restate the rules in a different way from the Spark plans, so the
tests can compare the two: the cooldown walks each key row by row in a recursive CTE
(instead of folding distinct times), bursts use a correlated ``EXISTS`` (instead of
neighbour gaps), and first rows use window ranks (instead of grouped minimums).
"""

from __future__ import annotations


def _cooldown_walk(name: str, source: str, key: tuple[str, str], time: str, order: str, gap: int, per_day: int) -> str:
    """Recursive CTEs ``<name>_rows`` and ``<name>`` giving keep and day gap per row of
    ``source`` (rows with a null key column are left out)."""
    k1, k2 = key
    return f"""
{name}_rows AS (
    SELECT task_id, {k1} AS k1, {k2} AS k2, {time} AS t,
           row_number() OVER (PARTITION BY {k1}, {k2} ORDER BY {order}) AS rn
    FROM {source} WHERE {k1} IS NOT NULL AND {k2} IS NOT NULL
),
{name}(k1, k2, rn, task_id, keep, gap, anchor) AS (
    SELECT k1, k2, rn, task_id, true, CAST(NULL AS BIGINT), t FROM {name}_rows WHERE rn = 1
    UNION ALL
    SELECT r.k1, r.k2, r.rn, r.task_id,
           coalesce(r.t - w.anchor >= {gap}, false),
           CAST(floor((r.t - w.anchor) / {per_day}) AS BIGINT),
           CASE WHEN r.t - w.anchor >= {gap} THEN r.t ELSE w.anchor END
    FROM {name} w JOIN {name}_rows r ON r.k1 = w.k1 AND r.k2 = w.k2 AND r.rn = w.rn + 1
)"""


COMPLETION_CTE = """
task_rows AS (SELECT DISTINCT * FROM tasks),
surveys AS (
    SELECT DISTINCT id, research_apply_id, version_id FROM task_rows
    WHERE research_apply_id IS NOT NULL AND research_apply_time >= TIMESTAMP '2019-09-20'
),
required AS (
    SELECT DISTINCT s.research_apply_id, q.xy_id
    FROM surveys s JOIN questions q ON q.version_id = s.version_id
    WHERE q.enable = 1 AND q.group_enable AND q.is_required AND q.is_entry AND q.statement_type = 0
      AND NOT EXISTS (
          SELECT 1 FROM hidden_items h
          WHERE h.task_id = s.id AND (h.xy_id = q.xy_id OR h.group_id = q.g_id))
),
completion AS (
    SELECT r.research_apply_id, count(*) AS required,
           count(*) FILTER (WHERE
               EXISTS (SELECT 1 FROM answers a WHERE a.research_id = r.research_apply_id AND a.r_id = r.xy_id)
               OR EXISTS (SELECT 1 FROM photos p WHERE p.research_id = r.research_apply_id AND p.question_id = r.xy_id)
           ) AS answered
    FROM required r GROUP BY r.research_apply_id
)"""

ADMITTED_CTE = COMPLETION_CTE + """,
admitted AS (
    SELECT t.id AS task_id, t.bank_id, b.name AS bank_name,
           CASE WHEN t.qrcode IS NOT NULL THEN q.user_id ELSE t.user_id END AS credited_manager,
           t.user_id, t.a_user_id, t.customer_id, a.mobile, a.id_card, t.qrcode, q.label,
           date_trunc('second', q.c_time) AS qr_created, t.bank_pro_id, t.loan_apply_id, t.research_apply_id,
           date_trunc('second', t.loan_apply_time) AS apply_time,
           CAST(date_trunc('second', t.loan_apply_time) AS DATE) AS apply_date,
           date_trunc('second', t.research_apply_time) AS research_apply_time,
           date_trunc('second', t.research_over_time) AS research_over_time,
           t.research_status, t.rec_amount,
           CAST(c.answered AS DOUBLE) / c.required AS completion,
           a.name AS applicant_name, t.customer_name, q.name AS qr_name, t.m_state
    FROM task_rows t
    JOIN banks b ON b.id = t.bank_id
    JOIN applicants a ON a.id = t.customer_id
    LEFT JOIN qr_codes q ON q.id = t.qrcode
    LEFT JOIN completion c ON c.research_apply_id = t.research_apply_id
    WHERE t.m_state = 5 AND t.loan_apply_time >= TIMESTAMP '2019-09-01' AND t.bank_id <> -9999
      AND b.name LIKE '%村镇银行%' AND a.name IS NOT NULL AND a.name NOT LIKE '%测试%'
)"""

APP_ORDER = "apply_date NULLS LAST, apply_time NULLS LAST, task_id"
SURVEY_TIME = "date_diff('second', TIMESTAMP '1970-01-01 00:00:00', research_over_time)"
SURVEY_ORDER = "research_over_time NULLS LAST, task_id"

APPLICATION_CASCADE_CTE = ADMITTED_CTE + """,
app_input AS (SELECT * FROM admitted WHERE credited_manager IS NOT NULL),""" + _cooldown_walk(
    "app_phone", "app_input", ("mobile", "bank_id"), "apply_date", APP_ORDER, 100, 1
) + """,
app_pass1 AS (SELECT i.* FROM app_input i JOIN app_phone w ON w.task_id = i.task_id WHERE w.keep),""" + _cooldown_walk(
    "app_id", "app_pass1", ("id_card", "bank_id"), "apply_date", APP_ORDER, 100, 1
) + """,
surviving AS (
    SELECT p.* FROM app_pass1 p JOIN app_id w ON w.task_id = p.task_id
    WHERE w.keep AND p.apply_date >= DATE '2019-09-20'
)"""

SURVEY_CASCADE_CTE = ADMITTED_CTE + """,
survey_input AS (SELECT * FROM admitted WHERE research_apply_time >= TIMESTAMP '2019-09-20'),""" + _cooldown_walk(
    "sv_phone", "survey_input", ("mobile", "bank_id"), SURVEY_TIME, SURVEY_ORDER, 8640000, 86400
) + """,
sv_pass1 AS (SELECT i.* FROM survey_input i JOIN sv_phone w ON w.task_id = i.task_id WHERE w.keep),""" + _cooldown_walk(
    "sv_id", "sv_pass1", ("id_card", "bank_id"), SURVEY_TIME, SURVEY_ORDER, 8640000, 86400
) + """,
passing AS (
    SELECT p.* FROM sv_pass1 p JOIN sv_id w ON w.task_id = p.task_id
    WHERE w.keep AND date_diff('second', p.research_apply_time, p.research_over_time) > 300 AND p.completion > 0.95
)"""

CAMPAIGN_FILINGS_CTE = """
filing_rows AS (SELECT DISTINCT * FROM filings),
campaign AS (
    SELECT id AS filing_id, name, c_user AS creator,
           TRY_CAST(regexp_replace(trim(c_user), '\\.0$', '') AS BIGINT) AS creator_id,
           TRY_CAST(regexp_replace(trim(bank_id), '\\.0$', '') AS BIGINT) AS bank_id,
           date_trunc('second', c_date) AS c_time,
           CAST(date_trunc('second', c_date) AS DATE) AS c_day,
           coalesce(extentive52, mobile_phone) AS phone,
           extentive45 AS season, real_address AS address,
           bank_id IS NOT NULL AS has_bank, mobile_phone IS NOT NULL AS has_raw_phone
    FROM filing_rows
    WHERE data_source = '0' AND (c_user IS NULL OR c_user <> '-1') AND c_date >= TIMESTAMP '2019-09-20'
)"""

SEASON_OK = (
    "season IS NOT NULL AND season NOT IN ('-1', '0', '1,2,3,4,5,6,7,8,9,10,11,12', '0,1,2,3,4,5,6,7,8,9,10,11,12')"
)

VALID_FILINGS_CTE = CAMPAIGN_FILINGS_CTE + f""",
scored AS (SELECT * FROM campaign WHERE has_raw_phone),
address_uses AS (
    SELECT creator, address, count(*) AS uses FROM scored
    WHERE creator IS NOT NULL AND address IS NOT NULL AND address NOT IN ('null', 'undefined')
    GROUP BY creator, address
),
ranked AS (
    SELECT s.*, u.uses, row_number() OVER (PARTITION BY s.phone ORDER BY s.c_time, s.filing_id) AS phone_rank
    FROM scored s LEFT JOIN address_uses u ON u.creator = s.creator AND u.address = s.address
),
firsts AS (SELECT * FROM ranked WHERE phone_rank = 1 AND creator IS NOT NULL),
calm AS (
    SELECT f.* FROM firsts f
    WHERE NOT EXISTS (
        SELECT 1 FROM firsts g
        WHERE g.creator = f.creator AND g.filing_id <> f.filing_id
          AND abs(date_diff('second', f.c_time, g.c_time)) <= 180)
),
valid_filings AS (SELECT * FROM calm WHERE {SEASON_OK} AND uses <= 8)"""

ACTIVE_BANKS_CTE = """
active AS (SELECT id AS bank_id, name AS bank_name FROM banks
           WHERE name LIKE '%村镇银行%' AND name NOT LIKE '%已废弃%')"""

def _daily_counts_cte(start: str, end: str) -> str:
    return DAILY_COUNTS_TEMPLATE.replace("DATE '2019-12-16'", f"DATE '{start}'").replace(
        "DATE '2019-12-22'", f"DATE '{end}'"
    )


DAILY_COUNTS_TEMPLATE = (
    APPLICATION_CASCADE_CTE
    + ","
    + SURVEY_CASCADE_CTE.split(ADMITTED_CTE + ",", 1)[1]
    + ","
    + VALID_FILINGS_CTE
    + ","
    + ACTIVE_BANKS_CTE
    + """,
daily_applications AS (
    SELECT credited_manager AS manager_id, apply_date AS day, count(*) AS applications
    FROM surviving GROUP BY ALL
),
daily_surveys AS (
    SELECT a_user_id AS manager_id, CAST(research_over_time AS DATE) AS day, count(*) AS surveys
    FROM passing WHERE a_user_id IS NOT NULL GROUP BY ALL
),
daily_filings AS (
    SELECT creator_id AS manager_id, c_day AS day, count(*) AS filings
    FROM valid_filings WHERE creator_id IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT manager_id, day FROM daily_applications
    UNION SELECT manager_id, day FROM daily_surveys
    UNION SELECT manager_id, day FROM daily_filings
),
scorecard AS (
    SELECT p.day, p.manager_id, m.bank_id, ab.bank_name, m.account, m.user_name AS manager_name,
           CAST(coalesce(f.filings, 0) + 3 * coalesce(a.applications, 0) + 4 * coalesce(s.surveys, 0) AS DOUBLE) AS points,
           coalesce(f.filings, 0) AS filings, coalesce(a.applications, 0) AS applications,
           coalesce(s.surveys, 0) AS surveys
    FROM pairs p
    JOIN managers m ON m.id = p.manager_id
    JOIN active ab ON ab.bank_id = m.bank_id
    LEFT JOIN daily_applications a ON a.manager_id = p.manager_id AND a.day = p.day
    LEFT JOIN daily_surveys s ON s.manager_id = p.manager_id AND s.day = p.day
    LEFT JOIN daily_filings f ON f.manager_id = p.manager_id AND f.day = p.day
    WHERE p.day BETWEEN DATE '2019-12-16' AND DATE '2019-12-22'
),
roster_rows AS (SELECT DISTINCT bank_name, manager_name, account FROM
    (SELECT DISTINCT * FROM roster)),
sums AS (
    SELECT bank_name, manager_name, account, sum(points) AS points, sum(filings) AS filings,
           sum(applications) AS applications, sum(surveys) AS surveys
    FROM scorecard GROUP BY ALL
),
totals AS (
    SELECT r.bank_name, r.manager_name, r.account, coalesce(s.points, 0) AS points,
           coalesce(s.filings, 0) AS filings, coalesce(s.applications, 0) AS applications,
           coalesce(s.surveys, 0) AS surveys
    FROM (SELECT DISTINCT * FROM roster) r
    LEFT JOIN sums s ON s.account = r.account AND s.bank_name = r.bank_name
)"""
)

ADMITTED_TASKS = "WITH " + ADMITTED_CTE + """
SELECT task_id, bank_id, bank_name, credited_manager, user_id, a_user_id, customer_id, mobile, id_card, qrcode,
       label, qr_created, bank_pro_id, loan_apply_id, research_apply_id, apply_time, apply_date,
       research_apply_time, research_over_time, research_status, rec_amount, completion
FROM admitted"""

SURVEY_COMPLETION = (
    "WITH " + COMPLETION_CTE
    + "\nSELECT research_apply_id, required, answered, CAST(answered AS DOUBLE) / required AS rate FROM completion"
)

CAMPAIGN_FILINGS = "WITH " + CAMPAIGN_FILINGS_CTE + "\nSELECT * FROM campaign"

ACTIVE_BANKS = "WITH " + ACTIVE_BANKS_CTE + "\nSELECT * FROM active"

APPLICATION_COOLDOWN_GAPS = (
    "WITH RECURSIVE " + ADMITTED_CTE + """,
app_input AS (SELECT * FROM admitted WHERE credited_manager IS NOT NULL),"""
    + _cooldown_walk("app_phone", "app_input", ("mobile", "bank_id"), "apply_date", APP_ORDER, 100, 1)
    + ","
    + _cooldown_walk("app_id", "app_input", ("id_card", "bank_id"), "apply_date", APP_ORDER, 100, 1)
    + """
SELECT i.task_id, p.keep AS phone_keep, p.gap AS phone_gap_days, d.keep AS id_keep, d.gap AS id_gap_days
FROM app_input i LEFT JOIN app_phone p ON p.task_id = i.task_id LEFT JOIN app_id d ON d.task_id = i.task_id"""
)

SURVEY_COOLDOWN_GAPS = (
    "WITH RECURSIVE " + ADMITTED_CTE + """,
survey_input AS (SELECT * FROM admitted WHERE research_apply_time >= TIMESTAMP '2019-09-20'),"""
    + _cooldown_walk("sv_phone", "survey_input", ("mobile", "bank_id"), SURVEY_TIME, SURVEY_ORDER, 8640000, 86400)
    + ","
    + _cooldown_walk("sv_id", "survey_input", ("id_card", "bank_id"), SURVEY_TIME, SURVEY_ORDER, 8640000, 86400)
    + """
SELECT i.task_id, p.keep AS phone_keep, p.gap AS phone_gap_days, d.keep AS id_keep, d.gap AS id_gap_days
FROM survey_input i LEFT JOIN sv_phone p ON p.task_id = i.task_id LEFT JOIN sv_id d ON d.task_id = i.task_id"""
)

DAILY_APPLICATIONS = (
    "WITH RECURSIVE " + APPLICATION_CASCADE_CTE
    + "\nSELECT credited_manager AS manager_id, apply_date AS day, count(*) AS applications FROM surviving GROUP BY ALL"
)

DAILY_SURVEYS = (
    "WITH RECURSIVE " + SURVEY_CASCADE_CTE
    + """
SELECT a_user_id AS manager_id, CAST(research_over_time AS DATE) AS day, count(*) AS surveys
FROM passing WHERE a_user_id IS NOT NULL GROUP BY ALL"""
)


def _nth_code_month(label: int, n: int, out: str) -> str:
    return (
        "WITH RECURSIVE " + APPLICATION_CASCADE_CTE
        + f""",
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY credited_manager, qrcode, year(apply_date), month(apply_date)
        ORDER BY apply_date, apply_time, task_id) AS rn
    FROM surviving WHERE label = {label} AND CAST(qr_created AS DATE) >= DATE '2019-09-20'
)
SELECT credited_manager AS manager_id, apply_date AS day, count(DISTINCT qrcode) AS {out}
FROM ranked WHERE rn = {n} GROUP BY ALL"""
    )


CHANNEL_MILESTONES = _nth_code_month(4, 2, "channels")
REFERRAL_MILESTONES = _nth_code_month(5, 3, "referrals")

QR_VALID_APPLICATIONS = (
    "WITH RECURSIVE " + APPLICATION_CASCADE_CTE
    + """
SELECT qrcode, year(apply_date) AS year, month(apply_date) AS month, count(DISTINCT loan_apply_id) AS valid_applications
FROM surviving WHERE qrcode IS NOT NULL GROUP BY ALL"""
)

FIRST_FILING_FLAGS = (
    "WITH " + CAMPAIGN_FILINGS_CTE
    + """
SELECT filing_id, phone,
       row_number() OVER (PARTITION BY phone ORDER BY c_time, filing_id) = 1 AS is_first,
       count(*) OVER (PARTITION BY phone) AS phone_rows
FROM campaign"""
)

FILING_BURST_FLAGS = (
    "WITH " + CAMPAIGN_FILINGS_CTE
    + """,
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY phone ORDER BY c_time, filing_id) AS phone_rank FROM campaign)
    WHERE phone_rank = 1 AND creator IS NOT NULL
)
SELECT f.filing_id, f.creator,
       date_diff('second', lag(f.c_time) OVER (PARTITION BY f.creator ORDER BY f.c_time, f.filing_id), f.c_time)
           AS prev_gap_seconds,
       NOT EXISTS (
           SELECT 1 FROM firsts g
           WHERE g.creator = f.creator AND g.filing_id <> f.filing_id
             AND abs(date_diff('second', f.c_time, g.c_time)) <= 180) AS burst_ok
FROM firsts f"""
)

DAILY_FILINGS = (
    "WITH " + VALID_FILINGS_CTE
    + """
SELECT creator_id AS manager_id, c_day AS day, count(*) AS filings
FROM valid_filings WHERE creator_id IS NOT NULL GROUP BY ALL"""
)

DAILY_COUNTS_CTE = _daily_counts_cte("2019-12-16", "2019-12-22")

WEEKLY_SCORECARD = "WITH RECURSIVE " + DAILY_COUNTS_CTE + "\nSELECT * FROM scorecard"

MANAGER_TOTALS = "WITH RECURSIVE " + DAILY_COUNTS_CTE + "\nSELECT * FROM totals"

MANAGER_LEADERBOARD = (
    "WITH RECURSIVE " + DAILY_COUNTS_CTE
    + """
SELECT bank_name, manager_name, account, points,
       (SELECT 1 + count(*) FROM totals o WHERE o.points > t.points) AS overall_rank,
       (SELECT 1 + count(*) FROM totals o WHERE o.points > t.points AND o.bank_name IS NOT DISTINCT FROM t.bank_name)
           AS rank_in_bank,
       filings, applications, surveys
FROM totals t"""
)

BANK_LEADERBOARD = (
    "WITH RECURSIVE " + DAILY_COUNTS_CTE
    + """,
banks_sum AS (
    SELECT bank_name, sum(points) AS points, sum(points) / count(*) AS mean_points, count(*) AS managers,
           sum(filings) AS filings, sum(applications) AS applications, sum(surveys) AS surveys
    FROM totals WHERE bank_name IS NOT NULL GROUP BY bank_name
)
SELECT bank_name, points, mean_points,
       (SELECT 1 + count(*) FROM banks_sum o WHERE o.mean_points > b.mean_points) AS rank,
       managers, filings, applications, surveys
FROM banks_sum b"""
)

def _decode(x: str) -> str:
    """Strict standard Base64 to UTF-8 text, null when malformed."""
    return (
        f"CASE WHEN regexp_full_match({x}, '(?:[A-Za-z0-9+/]{{4}})*(?:[A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=)?') "
        f"THEN try(decode(from_base64({x}))) END"
    )


def _decode_mixed(x: str) -> str:
    return f"CASE WHEN {x} LIKE '1%' THEN {x} ELSE {_decode(x)} END"


def _label(x: str) -> str:
    return (
        f"CASE {x} WHEN 0 THEN '其他' WHEN 1 THEN '个人' WHEN 2 THEN '商家' WHEN 3 THEN '银行资料' "
        f"WHEN 4 THEN '渠道' WHEN 5 THEN '老客户' ELSE CAST({x} AS VARCHAR) END"
    )


def _status(x: str) -> str:
    return f"CASE {x} WHEN 4 THEN '调查完成' WHEN 5 THEN '调查拒绝' ELSE CAST({x} AS VARCHAR) END"


WINDOW = "BETWEEN DATE '2019-12-16' AND DATE '2019-12-22'"

MANAGER_DIRECTORY = """
SELECT m.id AS manager_id, m.user_name AS manager_name, m.bank_id, m.dot_id, m.account, b.name AS bank_name,
       coalesce(b.name LIKE '%村镇银行%' AND b.name NOT LIKE '%已废弃%', false) AS active
FROM managers m LEFT JOIN banks b ON b.id = m.bank_id"""

QR_CODE_DIRECTORY = f"""
SELECT q.id AS qrcode, q.name AS qr_name, q.user_id AS owner_id, m.user_name AS owner_name, m.bank_id, q.label,
       {_label("q.label")} AS qr_label, date_trunc('second', q.c_time) AS created,
       CASE q.label WHEN 4 THEN 'channel' WHEN 5 THEN 'referral' END AS milestone_kind,
       coalesce(q.label IN (4, 5) AND CAST(q.c_time AS DATE) >= DATE '2019-09-20', false) AS eligible
FROM qr_codes q LEFT JOIN managers m ON m.id = q.user_id"""

SURVEY_PRODUCTS = "WITH " + ACTIVE_BANKS_CTE + """
SELECT t.id AS task_id, t.research_apply_id, p.name AS product_name, t.rec_amount
FROM (SELECT DISTINCT * FROM tasks) t
JOIN active b ON b.bank_id = t.bank_id
LEFT JOIN products p ON p.id = t.bank_pro_id
WHERE t.m_state = 5 AND t.loan_apply_time >= TIMESTAMP '2019-09-20'"""

APPLICANT_IDENTITY_DECODE = f"""
SELECT id, bank_id, name, {_decode("id_card")} AS id_card_text, {_decode("mobile")} AS mobile_text FROM applicants"""

FINISHED_BODY = ACTIVE_BANKS_CTE + f""",
finished AS (
    SELECT t.id AS task_id, t.research_apply_id, b.bank_name, t.customer_name, a.id_card, a.mobile, t.loan_apply_id,
           p.name AS product_name, mm.user_name AS marketing_manager, hm.user_name AS handling_manager,
           CAST(c.answered AS DOUBLE) / c.required AS completion,
           date_diff('second', date_trunc('second', t.research_apply_time), date_trunc('second', t.research_over_time))
               / 60.0 AS minutes,
           date_trunc('second', t.research_over_time) AS finished_at, {_status("t.research_status")} AS status
    FROM task_rows t
    JOIN active b ON b.bank_id = t.bank_id
    LEFT JOIN applicants a ON a.id = t.customer_id
    LEFT JOIN products p ON p.id = t.bank_pro_id
    LEFT JOIN managers mm ON mm.id = t.user_id
    LEFT JOIN managers hm ON hm.id = t.a_user_id
    LEFT JOIN completion c ON c.research_apply_id = t.research_apply_id
    WHERE t.research_status IN (4, 5) AND CAST(date_trunc('second', t.research_over_time) AS DATE) {WINDOW}
)"""

FINISHED_CTE = COMPLETION_CTE + "," + FINISHED_BODY

FINISHED_SURVEYS = "WITH " + FINISHED_CTE + "\nSELECT * FROM finished"

APPLICATION_AUDIT = (
    "WITH RECURSIVE " + ADMITTED_CTE + """,
app_input AS (SELECT * FROM admitted WHERE credited_manager IS NOT NULL),"""
    + _cooldown_walk("app_phone", "app_input", ("mobile", "bank_id"), "apply_date", APP_ORDER, 100, 1)
    + ","
    + _cooldown_walk("app_id", "app_input", ("id_card", "bank_id"), "apply_date", APP_ORDER, 100, 1)
    + f"""
SELECT i.task_id, i.bank_name, i.applicant_name AS customer_name, {_decode("i.id_card")} AS id_card,
       {_decode("i.mobile")} AS mobile, mm.user_name AS marketing_manager, hm.user_name AS handling_manager,
       CASE WHEN i.qrcode IS NOT NULL THEN '二维码' ELSE 'APP' END AS source_channel, i.qr_name,
       {_label("i.label")} AS qr_label, pr.name AS product_name, i.apply_date, i.m_state, i.rec_amount, i.qrcode,
       p.keep AND d.keep AS cooldown_ok
FROM app_input i
JOIN app_phone p ON p.task_id = i.task_id
JOIN app_id d ON d.task_id = i.task_id
LEFT JOIN products pr ON pr.id = i.bank_pro_id
LEFT JOIN managers mm ON mm.id = i.credited_manager
LEFT JOIN managers hm ON hm.id = i.a_user_id
WHERE i.apply_date >= DATE '2019-09-20' AND i.apply_date {WINDOW}"""
)

SURVEY_AUDIT = (
    "WITH RECURSIVE " + ADMITTED_CTE + """,
survey_input AS (SELECT * FROM admitted WHERE research_apply_time >= TIMESTAMP '2019-09-20'),"""
    + _cooldown_walk("sv_phone", "survey_input", ("mobile", "bank_id"), SURVEY_TIME, SURVEY_ORDER, 8640000, 86400)
    + ","
    + _cooldown_walk("sv_id", "survey_input", ("id_card", "bank_id"), SURVEY_TIME, SURVEY_ORDER, 8640000, 86400)
    + f""",
rows AS (
    SELECT i.*, p.keep AND d.keep AS cooldown_ok,
           date_diff('second', i.research_apply_time, i.research_over_time) AS seconds
    FROM survey_input i JOIN sv_phone p ON p.task_id = i.task_id JOIN sv_id d ON d.task_id = i.task_id
    WHERE CAST(i.research_over_time AS DATE) {WINDOW}
)
SELECT r.task_id, r.bank_name, r.applicant_name AS customer_name, {_decode("r.id_card")} AS id_card,
       {_decode("r.mobile")} AS mobile, r.loan_apply_id, pr.name AS product_name, mm.user_name AS marketing_manager,
       hm.user_name AS handling_manager, r.completion, r.seconds / 60.0 AS minutes,
       r.research_over_time AS finished_at, {_status("r.research_status")} AS status, r.cooldown_ok,
       r.seconds > 300 AS duration_ok, r.completion > 0.95 AS completion_ok
FROM rows r
LEFT JOIN products pr ON pr.id = r.bank_pro_id
LEFT JOIN managers mm ON mm.id = r.credited_manager
LEFT JOIN managers hm ON hm.id = r.a_user_id"""
)

FILING_AUDIT = "WITH " + CAMPAIGN_FILINGS_CTE + "," + ACTIVE_BANKS_CTE + f""",
audited AS (SELECT * FROM campaign WHERE has_bank),
address_uses AS (
    SELECT creator, address, count(*) AS uses FROM audited
    WHERE creator IS NOT NULL AND address IS NOT NULL AND address NOT IN ('null', 'undefined')
    GROUP BY creator, address
),
ranked AS (
    SELECT s.*, u.uses, row_number() OVER (PARTITION BY s.phone ORDER BY s.c_time, s.filing_id) = 1 AS is_first
    FROM audited s LEFT JOIN address_uses u ON u.creator = s.creator AND u.address = s.address
),
firsts AS (SELECT * FROM ranked WHERE is_first AND creator IS NOT NULL),
bursts AS (
    SELECT f.filing_id, NOT EXISTS (
        SELECT 1 FROM firsts g
        WHERE g.creator = f.creator AND g.filing_id <> f.filing_id
          AND abs(date_diff('second', f.c_time, g.c_time)) <= 180) AS burst_ok
    FROM firsts f
)
SELECT r.filing_id, ab.bank_name, m.user_name AS manager_name, m.account, r.name AS customer_name,
       r.c_time AS created_at, r.season, {_decode_mixed("r.phone")} AS phone, r.address, b.burst_ok, r.is_first,
       r.season IS NOT NULL AND r.season NOT IN ('-1', '0', '1,2,3,4,5,6,7,8,9,10,11,12',
           '0,1,2,3,4,5,6,7,8,9,10,11,12') AS season_ok,
       coalesce(r.uses <= 8, false) AS address_ok, r.c_day AS created_date
FROM ranked r
LEFT JOIN bursts b ON b.filing_id = r.filing_id
LEFT JOIN active ab ON ab.bank_id = r.bank_id
LEFT JOIN managers m ON m.id = r.creator_id
WHERE r.c_day {WINDOW}"""

VALID_FILING_DETAIL = "WITH " + VALID_FILINGS_CTE + f"""
SELECT v.filing_id, b.name AS bank_name, m.user_name AS manager_name, m.account, v.name AS customer_name,
       v.c_time AS created_at, v.season, {_decode_mixed("v.phone")} AS phone, v.address, v.uses AS address_uses
FROM valid_filings v
JOIN banks b ON b.id = v.bank_id AND b.name LIKE '%村镇银行%'
JOIN managers m ON m.id = v.creator_id
WHERE v.c_day {WINDOW} AND b.name IS NOT NULL AND m.user_name IS NOT NULL AND m.account IS NOT NULL
  AND v.name IS NOT NULL AND v.season IS NOT NULL AND v.phone IS NOT NULL AND v.address IS NOT NULL
  AND v.uses IS NOT NULL"""

COOLDOWN_RULE_COMPARISON = (
    "WITH RECURSIVE " + APPLICATION_CASCADE_CTE + ","
    + _cooldown_walk("aud_phone", "app_input", ("mobile", "bank_id"), "apply_date", APP_ORDER, 100, 1)
    + ","
    + _cooldown_walk("aud_id", "app_input", ("id_card", "bank_id"), "apply_date", APP_ORDER, 100, 1)
    + """
SELECT i.task_id, i.apply_date,
       i.task_id IN (SELECT task_id FROM surviving) AS cascade_keep,
       coalesce(p.keep AND d.keep, false) AS audit_keep,
       (i.task_id IN (SELECT task_id FROM surviving)) <> coalesce(p.keep AND d.keep, false) AS differs
FROM app_input i
LEFT JOIN aud_phone p ON p.task_id = i.task_id
LEFT JOIN aud_id d ON d.task_id = i.task_id
WHERE i.apply_date >= DATE '2019-09-20'"""
)

REPEAT_APPLICANTS_ACROSS_BANKS = "WITH " + ADMITTED_CTE + """
SELECT id_card, count(DISTINCT bank_id) AS banks, count(*) AS applications, min(apply_date) AS first_date,
       max(apply_date) AS last_date
FROM admitted WHERE apply_date >= DATE '2019-09-20' AND id_card IS NOT NULL
GROUP BY id_card HAVING count(DISTINCT bank_id) >= 2"""

ADDRESS_USE_COUNTS = "WITH " + CAMPAIGN_FILINGS_CTE + """
SELECT creator, address, count(*) AS uses FROM campaign
WHERE creator IS NOT NULL AND address IS NOT NULL AND address NOT IN ('null', 'undefined')
GROUP BY creator, address"""

OVERUSED_ADDRESSES = "WITH " + CAMPAIGN_FILINGS_CTE + """
SELECT creator, address, count(*) AS uses, count(DISTINCT phone) AS phones, min(c_time) AS first_time,
       max(c_time) AS last_time
FROM campaign
WHERE creator IS NOT NULL AND address IS NOT NULL AND address NOT IN ('null', 'undefined')
GROUP BY creator, address HAVING count(*) > 8"""

SHARED_PHONES = "WITH " + CAMPAIGN_FILINGS_CTE + """,
used AS (SELECT * FROM campaign WHERE phone IS NOT NULL AND creator IS NOT NULL),
firsts AS (
    SELECT phone, creator AS first_creator, c_time AS first_time FROM (
        SELECT *, row_number() OVER (PARTITION BY phone ORDER BY c_time, filing_id) AS rn FROM used) WHERE rn = 1
)
SELECT u.phone, count(DISTINCT u.creator) AS creators, count(*) AS filings, f.first_creator, f.first_time
FROM used u JOIN firsts f ON f.phone = u.phone
GROUP BY u.phone, f.first_creator, f.first_time HAVING count(DISTINCT u.creator) >= 2"""

SURVEY_GATE_SUMMARY = "WITH RECURSIVE " + SURVEY_CASCADE_CTE + """,
survivors AS (
    SELECT p.*, date_diff('second', p.research_apply_time, p.research_over_time) AS seconds
    FROM sv_pass1 p JOIN sv_id w ON w.task_id = p.task_id WHERE w.keep
)
SELECT a_user_id AS manager_id, count(*) AS survivors,
       count(*) FILTER (WHERE NOT coalesce(seconds > 300, false)) AS too_short,
       count(*) FILTER (WHERE NOT coalesce(completion > 0.95, false)) AS incomplete,
       count(*) FILTER (WHERE coalesce(seconds > 300, false) AND coalesce(completion > 0.95, false)) AS passing
FROM survivors WHERE a_user_id IS NOT NULL GROUP BY a_user_id"""

MANAGER_FILING_REJECTION_RATES = "WITH " + VALID_FILINGS_CTE + """
SELECT r.creator_id AS manager_id, count(*) AS filings,
       count(*) FILTER (WHERE r.filing_id IN (SELECT filing_id FROM valid_filings)) AS valid,
       count(*) FILTER (WHERE r.phone_rank > 1) AS not_first,
       1 - CAST(count(*) FILTER (WHERE r.filing_id IN (SELECT filing_id FROM valid_filings)) AS DOUBLE) / count(*)
           AS invalid_share
FROM ranked r WHERE r.creator_id IS NOT NULL GROUP BY r.creator_id"""

NTH_APPLICATION_PER_CODE_MONTH = "WITH RECURSIVE " + APPLICATION_CASCADE_CTE + """,
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY credited_manager, qrcode, year(apply_date), month(apply_date)
        ORDER BY apply_date, apply_time, task_id) AS rn
    FROM surviving WHERE label IN (4, 5) AND CAST(qr_created AS DATE) >= DATE '2019-09-20'
)
SELECT credited_manager AS manager_id, qrcode, year(apply_date) AS year, month(apply_date) AS month, task_id,
       loan_apply_id, apply_date
FROM ranked WHERE rn = 2"""

QUALIFICATION_CTE = f""",
valid AS (
    SELECT qrcode, year(apply_date) AS year, month(apply_date) AS month,
           count(DISTINCT loan_apply_id) AS valid_applications
    FROM surviving WHERE qrcode IS NOT NULL GROUP BY ALL
),
raw AS (
    SELECT b.bank_name, m.user_name AS manager_name, m.account, t.qrcode, q.name AS qr_name, q.label,
           year(t.loan_apply_time) AS year, month(t.loan_apply_time) AS month
    FROM task_rows t
    JOIN active b ON b.bank_id = t.bank_id
    JOIN qr_codes q ON q.id = t.qrcode AND q.c_time >= TIMESTAMP '2019-09-20'
    LEFT JOIN managers m ON m.id = q.user_id
    WHERE t.m_state = 5 AND t.loan_apply_time >= TIMESTAMP '2019-09-20' AND q.label IN (4, 5)
      AND b.bank_name IS NOT NULL AND m.user_name IS NOT NULL AND m.account IS NOT NULL
),
months AS (
    SELECT bank_name, manager_name, account, qrcode, qr_name, label, year, month, count(*) AS applications
    FROM raw GROUP BY ALL
),
qualification AS (
    SELECT mo.bank_name, mo.manager_name, mo.account, mo.qrcode, mo.qr_name, {_label("mo.label")} AS qr_label,
           mo.year, mo.month, mo.applications, coalesce(v.valid_applications, 0) AS valid_applications,
           coalesce(v.valid_applications, 0) >= CASE WHEN mo.label = 4 THEN 2 ELSE 3 END AS qualified
    FROM months mo LEFT JOIN valid v ON v.qrcode = mo.qrcode AND v.year = mo.year AND v.month = mo.month
)"""

QR_MONTH_QUALIFICATION = (
    "WITH RECURSIVE " + APPLICATION_CASCADE_CTE + "," + ACTIVE_BANKS_CTE + QUALIFICATION_CTE
    + "\nSELECT * FROM qualification"
)

BANK_DAILY_POINTS = "WITH RECURSIVE " + DAILY_COUNTS_CTE + """
SELECT bank_id, bank_name, day, sum(points) AS points, sum(filings) AS filings, sum(applications) AS applications,
       sum(surveys) AS surveys, count(*) AS active_managers
FROM scorecard GROUP BY bank_id, bank_name, day"""

FINAL_CAMPAIGN_STANDINGS = "WITH RECURSIVE " + _daily_counts_cte("2019-09-20", "2019-12-29") + """
SELECT bank_name, manager_name, account, points,
       (SELECT 1 + count(*) FROM totals o WHERE o.points > t.points) AS overall_rank,
       (SELECT 1 + count(*) FROM totals o WHERE o.points > t.points AND o.bank_name IS NOT DISTINCT FROM t.bank_name)
           AS rank_in_bank,
       filings, applications, surveys
FROM totals t"""

MANAGER_CUMULATIVE_POINTS = "WITH RECURSIVE " + _daily_counts_cte("2019-09-20", "2019-12-29") + """
SELECT s.manager_id, s.day, s.points,
       (SELECT sum(o.points) FROM scorecard o WHERE o.manager_id = s.manager_id AND o.day <= s.day)
           AS cumulative_points
FROM scorecard s"""

ROSTER_RECONCILIATION = "WITH RECURSIVE " + DAILY_COUNTS_CTE + """
SELECT s.bank_name, s.manager_name, s.account, s.points,
       EXISTS (SELECT 1 FROM roster r WHERE r.account = s.account AND r.bank_name IS DISTINCT FROM s.bank_name)
           AS account_on_roster
FROM sums s
WHERE NOT EXISTS (SELECT 1 FROM roster r WHERE r.account = s.account AND r.bank_name = s.bank_name)"""

DATA_QUALITY_REPORT = f"""
SELECT 'tasks_repeated' AS "check", (SELECT count(*) FROM tasks) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tasks)) AS rows
UNION ALL SELECT 'tasks_bank_sentinel', count(*) FROM tasks WHERE bank_id = -9999
UNION ALL SELECT 'tasks_unknown_qrcode', count(*) FROM tasks t
    WHERE qrcode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM qr_codes q WHERE q.id = t.qrcode)
UNION ALL SELECT 'tasks_unknown_applicant', count(*) FROM tasks t
    WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM applicants a WHERE a.id = t.customer_id)
UNION ALL SELECT 'tasks_unknown_product', count(*) FROM tasks t
    WHERE bank_pro_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = t.bank_pro_id)
UNION ALL SELECT 'tasks_unknown_bank', count(*) FROM tasks t
    WHERE bank_id IS NOT NULL AND bank_id <> -9999 AND NOT EXISTS (SELECT 1 FROM banks b WHERE b.id = t.bank_id)
UNION ALL SELECT 'filings_repeated', (SELECT count(*) FROM filings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM filings))
UNION ALL SELECT 'filings_creator_sentinel', count(*) FROM filings WHERE c_user = '-1'
UNION ALL SELECT 'filings_bad_bank_text', count(*) FROM filings
    WHERE bank_id IS NOT NULL AND TRY_CAST(regexp_replace(trim(bank_id), '\\.0$', '') AS BIGINT) IS NULL
UNION ALL SELECT 'filings_junk_address', count(*) FROM filings WHERE real_address IN ('null', 'undefined', '')
UNION ALL SELECT 'applicants_bad_encoding', count(*) FROM applicants
    WHERE (id_card IS NOT NULL AND {_decode("id_card")} IS NULL) OR (mobile IS NOT NULL AND {_decode("mobile")} IS NULL)
UNION ALL SELECT 'answers_orphan', count(*) FROM answers a
    WHERE NOT EXISTS (SELECT 1 FROM tasks t WHERE t.research_apply_id = a.research_id)
UNION ALL SELECT 'photos_orphan', count(*) FROM photos p
    WHERE NOT EXISTS (SELECT 1 FROM tasks t WHERE t.research_apply_id = p.research_id)
UNION ALL SELECT 'managers_unknown_bank', count(*) FROM managers m
    WHERE bank_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM banks b WHERE b.id = m.bank_id)"""

VALID_SURVEY_DETAIL = "WITH RECURSIVE " + SURVEY_CASCADE_CTE + "," + FINISHED_BODY + f""",
described AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_apply_id ORDER BY task_id) AS rn
        FROM finished WHERE loan_apply_id IS NOT NULL)
    WHERE rn = 1
)
SELECT p.task_id, d.bank_name, d.customer_name, {_decode("d.id_card")} AS id_card, {_decode("d.mobile")} AS mobile,
       p.loan_apply_id, d.product_name, d.marketing_manager, d.handling_manager, p.completion,
       date_diff('second', p.research_apply_time, p.research_over_time) / 60.0 AS minutes,
       p.research_over_time AS finished_at, {_status("p.research_status")} AS status
FROM passing p LEFT JOIN described d ON d.loan_apply_id = p.loan_apply_id
WHERE CAST(p.research_over_time AS DATE) {WINDOW}"""

DETAIL_CHAIN_CTE = """
detail_base AS (
    SELECT t.id AS task_id, t.bank_id, b.bank_name,
           CASE WHEN t.qrcode IS NOT NULL THEN q.user_id ELSE t.user_id END AS credited_manager,
           t.a_user_id, t.customer_name, a.mobile, a.id_card, t.qrcode, q.name AS qr_name, q.label, t.bank_pro_id,
           t.m_state, t.rec_amount, date_trunc('second', t.loan_apply_time) AS apply_time,
           CAST(date_trunc('second', t.loan_apply_time) AS DATE) AS apply_date
    FROM task_rows t
    JOIN active b ON b.bank_id = t.bank_id
    LEFT JOIN qr_codes q ON q.id = t.qrcode
    LEFT JOIN applicants a ON a.id = t.customer_id
    WHERE t.m_state = 5 AND t.loan_apply_time >= TIMESTAMP '2019-09-01'
),
detail_input AS (SELECT * FROM detail_base WHERE credited_manager IS NOT NULL),""" + _cooldown_walk(
    "dt_phone", "detail_input", ("mobile", "bank_id"), "apply_date", APP_ORDER, 100, 1
) + """,
dt_pass1 AS (SELECT i.* FROM detail_input i JOIN dt_phone w ON w.task_id = i.task_id WHERE w.keep),""" + _cooldown_walk(
    "dt_id", "dt_pass1", ("id_card", "bank_id"), "apply_date", APP_ORDER, 100, 1
) + f""",
kept AS (
    SELECT p.* FROM dt_pass1 p JOIN dt_id w ON w.task_id = p.task_id
    WHERE w.keep AND p.apply_date >= DATE '2019-09-20'
)"""

DETAIL_APPLICATION_COLUMNS = f"""
SELECT k.task_id, k.bank_name, k.customer_name, {_decode("k.id_card")} AS id_card, {_decode("k.mobile")} AS mobile,
       mm.user_name AS marketing_manager, hm.user_name AS handling_manager,
       CASE WHEN k.qrcode IS NOT NULL THEN '二维码' ELSE 'APP' END AS source_channel, k.qr_name,
       {_label("k.label")} AS qr_label, p.name AS product_name, k.apply_date, k.m_state, k.rec_amount, k.qrcode,
       year(k.apply_date) AS year, month(k.apply_date) AS month"""

DETAIL_APPLICATION_FROM = """
FROM kept k
LEFT JOIN products p ON p.id = k.bank_pro_id
LEFT JOIN managers mm ON mm.id = k.credited_manager
LEFT JOIN managers hm ON hm.id = k.a_user_id"""

VALID_APPLICATION_DETAIL = (
    "WITH RECURSIVE " + ACTIVE_BANKS_CTE + ",\ntask_rows AS (SELECT DISTINCT * FROM tasks)," + DETAIL_CHAIN_CTE
    + "\n" + DETAIL_APPLICATION_COLUMNS + DETAIL_APPLICATION_FROM + f"\nWHERE k.apply_date {WINDOW}"
)

MONTHLY_SCORECARD = "WITH RECURSIVE " + _daily_counts_cte("2019-12-01", "2019-12-31") + """,
ms_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY credited_manager, qrcode, year(apply_date), month(apply_date)
        ORDER BY apply_date, apply_time, task_id) AS ms_rn
    FROM surviving WHERE label IN (4, 5) AND CAST(qr_created AS DATE) >= DATE '2019-09-20'
),
ch AS (SELECT credited_manager AS manager_id, apply_date AS day, count(DISTINCT qrcode) AS n
       FROM ms_ranked WHERE label = 4 AND ms_rn = 2 GROUP BY ALL),
rf AS (SELECT credited_manager AS manager_id, apply_date AS day, count(DISTINCT qrcode) AS n
       FROM ms_ranked WHERE label = 5 AND ms_rn = 3 GROUP BY ALL),
monthly AS (
    SELECT s.*,
           CASE WHEN s.applications > 0 OR s.surveys > 0 THEN coalesce(c.n, 0) ELSE 0 END AS channels,
           CASE WHEN s.applications > 0 OR s.surveys > 0 THEN coalesce(r.n, 0) ELSE 0 END AS referrals
    FROM scorecard s
    LEFT JOIN ch c ON c.manager_id = s.manager_id AND c.day = s.day
    LEFT JOIN rf r ON r.manager_id = s.manager_id AND r.day = s.day
)
SELECT day, manager_id, bank_id, bank_name, account, manager_name,
       CAST(filings + 3 * applications + 4 * surveys + 2.5 * channels + 2.5 * referrals AS DOUBLE) AS points,
       filings, channels, referrals, applications, surveys
FROM monthly"""

MANAGER_WEEKLY_POINTS = "WITH RECURSIVE " + _daily_counts_cte("2019-09-20", "2019-12-29") + """,
weekly AS (
    SELECT manager_id, CAST(date_trunc('week', day) AS DATE) AS week_start, sum(points) AS points
    FROM scorecard GROUP BY ALL
)
SELECT w.manager_id, w.week_start, w.points, coalesce(p.points, 0) AS previous_points,
       w.points - coalesce(p.points, 0) AS change
FROM weekly w LEFT JOIN weekly p ON p.manager_id = w.manager_id AND p.week_start = w.week_start - 7"""

TASKS_INGEST = """
SELECT id, CASE WHEN bank_id = -9999 THEN NULL ELSE bank_id END AS bank_id, dot_id, user_id, a_user_id, customer_id,
       customer_name, qrcode, pro_id, bank_pro_id, loan_apply_id, date_trunc('second', loan_apply_time) AS loan_apply_time,
       m_state, rec_amount, research_apply_id, date_trunc('second', research_apply_time) AS research_apply_time,
       date_trunc('second', research_over_time) AS research_over_time, research_status, version_id
FROM (SELECT DISTINCT * FROM tasks)"""

FILINGS_INGEST = """
SELECT id, name, TRY_CAST(regexp_replace(trim(bank_id), '\\.0$', '') AS BIGINT) AS bank_id, c_user,
       CASE WHEN c_user = '-1' THEN NULL ELSE TRY_CAST(regexp_replace(trim(c_user), '\\.0$', '') AS BIGINT) END
           AS creator_id,
       TRY_CAST(regexp_replace(trim(customer_owner_id), '\\.0$', '') AS BIGINT) AS owner_id,
       date_trunc('second', c_date) AS c_time, CAST(date_trunc('second', c_date) AS DATE) AS c_day,
       coalesce(extentive52, mobile_phone) AS phone, id_card, extentive45 AS season, data_source AS source,
       longitude, latitude, real_address AS address
FROM (SELECT DISTINCT * FROM filings)"""

ROSTER_INGEST = """
SELECT TRY_CAST(trim(bank_id) AS BIGINT) AS bank_id, bank_name, TRY_CAST(trim(manager_id) AS BIGINT) AS manager_id,
       manager_name, account
FROM (SELECT DISTINCT * FROM roster)"""

DECODED_FILING_PHONES = "WITH " + CAMPAIGN_FILINGS_CTE + f"""
SELECT filing_id, phone AS phone_stored, {_decode_mixed("phone")} AS phone_text FROM campaign"""

BURST_EPISODES = "WITH " + CAMPAIGN_FILINGS_CTE + """,
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY phone ORDER BY c_time, filing_id) AS phone_rank FROM campaign)
    WHERE phone_rank = 1 AND creator IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN prev_gap IS NULL OR prev_gap > 180 THEN 1 ELSE 0 END AS is_start FROM (
        SELECT *, date_diff('second', lag(c_time) OVER (PARTITION BY creator ORDER BY c_time, filing_id), c_time)
                      AS prev_gap
        FROM firsts)
),
runs AS (
    SELECT *, sum(is_start) OVER (PARTITION BY creator ORDER BY c_time, filing_id ROWS UNBOUNDED PRECEDING) AS run
    FROM marked
)
SELECT max(CASE WHEN is_start = 1 THEN filing_id END) AS first_filing_id, creator, min(c_time) AS start_time,
       max(c_time) AS end_time, count(*) AS filings
FROM runs GROUP BY creator, run HAVING count(*) >= 2"""

QR_CODE_MONTH_FUNNEL = "WITH RECURSIVE " + APPLICATION_CASCADE_CTE + """,
funnel_input AS (SELECT * FROM app_input WHERE qrcode IS NOT NULL AND apply_date >= DATE '2019-09-20'),
counts AS (
    SELECT i.qrcode, year(i.apply_date) AS y, month(i.apply_date) AS m, count(*) AS admitted,
           count(s.task_id) AS surviving
    FROM funnel_input i LEFT JOIN surviving s ON s.task_id = i.task_id GROUP BY ALL
),
ms_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY credited_manager, qrcode, year(apply_date), month(apply_date)
        ORDER BY apply_date, apply_time, task_id) AS ms_rn
    FROM surviving WHERE label IN (4, 5) AND CAST(qr_created AS DATE) >= DATE '2019-09-20'
),
hits AS (
    SELECT qrcode, year(apply_date) AS y, month(apply_date) AS m, apply_date AS milestone_day FROM ms_ranked
    WHERE (label = 4 AND ms_rn = 2) OR (label = 5 AND ms_rn = 3)
)
SELECT c.qrcode, c.y AS year, c.m AS month, c.admitted, c.surviving, h.milestone_day
FROM counts c LEFT JOIN hits h ON h.qrcode = c.qrcode AND h.y = c.y AND h.m = c.m"""

QR_MONTH_APPLICATIONS = (
    "WITH RECURSIVE " + APPLICATION_CASCADE_CTE + "," + ACTIVE_BANKS_CTE + QUALIFICATION_CTE + "," + DETAIL_CHAIN_CTE
    + ",\napps AS (\n" + DETAIL_APPLICATION_COLUMNS + DETAIL_APPLICATION_FROM + """
)
SELECT q.qrcode, q.year, q.month, q.qualified, a.task_id, a.bank_name, a.customer_name, a.id_card, a.mobile,
       a.marketing_manager, a.handling_manager, a.source_channel, a.qr_label, a.qr_name, a.product_name,
       a.apply_date, a.m_state, a.rec_amount
FROM qualification q LEFT JOIN apps a
  ON a.bank_name = q.bank_name AND a.qrcode = q.qrcode AND a.qr_name = q.qr_name AND a.qr_label = q.qr_label
 AND a.year = q.year AND a.month = q.month"""
)

# Report name -> reference statement.
POINTS_LEDGER = (
    MONTHLY_SCORECARD[: MONTHLY_SCORECARD.rindex(")\nSELECT day") + 1]
    + """,
ledger AS (
    SELECT 'filing' AS kind, filing_id AS item_id, creator_id AS manager_id, c_day AS day, 1.0 AS points FROM valid_filings
    UNION ALL SELECT 'application', task_id, credited_manager, apply_date, 3.0 FROM surviving
    UNION ALL SELECT 'survey', task_id, a_user_id, CAST(research_over_time AS DATE), 4.0 FROM passing
    UNION ALL SELECT 'channel', qrcode, credited_manager, apply_date, 2.5 FROM ms_ranked WHERE label = 4 AND ms_rn = 2
    UNION ALL SELECT 'referral', qrcode, credited_manager, apply_date, 2.5 FROM ms_ranked WHERE label = 5 AND ms_rn = 3
)
SELECT l.kind, l.item_id, l.manager_id, m.bank_id, l.day, CAST(l.points AS DOUBLE) AS points
FROM ledger l JOIN monthly m ON m.manager_id = l.manager_id AND m.day = l.day
WHERE l.kind NOT IN ('channel', 'referral') OR m.applications + m.surveys > 0"""
)

# Every week is scored anew from the filings known at its end.
REVOKED_FILINGS = "WITH " + VALID_FILINGS_CTE + f""",
dated AS (SELECT *, c_day + CAST(7 - isodow(c_day) AS INTEGER) AS week_end FROM ranked),
then_counted AS (
    SELECT f.*, (SELECT count(*) FROM scored s
                 WHERE s.creator = f.creator AND s.address = f.address AND s.c_day <= f.week_end) AS uses_then
    FROM dated f
    WHERE phone_rank = 1 AND creator_id IS NOT NULL AND {SEASON_OK} AND address NOT IN ('null', 'undefined')
      AND NOT EXISTS (
          SELECT 1 FROM firsts g
          WHERE g.creator = f.creator AND g.filing_id <> f.filing_id AND g.c_day <= f.week_end
            AND abs(date_diff('second', f.c_time, g.c_time)) <= 180)
)
SELECT filing_id, creator_id AS manager_id, c_day AS day, week_end, uses_then, uses AS uses_now
FROM then_counted WHERE uses_then <= 8 AND filing_id NOT IN (SELECT filing_id FROM valid_filings)"""

QUESTION_ANSWER_RATES = "WITH " + COMPLETION_CTE + """,
asked AS (
    SELECT r.xy_id, c.answered / c.required AS rate,
           EXISTS (SELECT 1 FROM answers a WHERE a.research_id = r.research_apply_id AND a.r_id = r.xy_id)
           OR EXISTS (SELECT 1 FROM photos p WHERE p.research_id = r.research_apply_id AND p.question_id = r.xy_id) AS hit
    FROM required r JOIN completion c ON c.research_apply_id = r.research_apply_id
)
SELECT a.xy_id, q.version_id, q.g_id AS group_id, count(*) AS required, count(*) FILTER (WHERE hit) AS answered,
       count(*) FILTER (WHERE hit) / count(*) AS answer_rate,
       count(*) FILTER (WHERE NOT hit AND NOT rate > 0.95) AS missed_below_gate
FROM asked a JOIN questions q ON q.xy_id = a.xy_id GROUP BY ALL"""

REFERENCE_SQL = {
    "points_ledger": POINTS_LEDGER,
    "revoked_filings": REVOKED_FILINGS,
    "question_answer_rates": QUESTION_ANSWER_RATES,
    "admitted_tasks": ADMITTED_TASKS,
    "survey_completion": SURVEY_COMPLETION,
    "campaign_filings": CAMPAIGN_FILINGS,
    "active_banks": ACTIVE_BANKS,
    "application_cooldown_gaps": APPLICATION_COOLDOWN_GAPS,
    "survey_cooldown_gaps": SURVEY_COOLDOWN_GAPS,
    "daily_applications": DAILY_APPLICATIONS,
    "daily_surveys": DAILY_SURVEYS,
    "channel_milestones": CHANNEL_MILESTONES,
    "referral_milestones": REFERRAL_MILESTONES,
    "qr_valid_applications": QR_VALID_APPLICATIONS,
    "first_filing_flags": FIRST_FILING_FLAGS,
    "filing_burst_flags": FILING_BURST_FLAGS,
    "daily_filings": DAILY_FILINGS,
    "weekly_scorecard": WEEKLY_SCORECARD,
    "manager_totals": MANAGER_TOTALS,
    "manager_leaderboard": MANAGER_LEADERBOARD,
    "bank_leaderboard": BANK_LEADERBOARD,
    "manager_directory": MANAGER_DIRECTORY,
    "qr_code_directory": QR_CODE_DIRECTORY,
    "survey_products": SURVEY_PRODUCTS,
    "applicant_identity_decode": APPLICANT_IDENTITY_DECODE,
    "finished_surveys": FINISHED_SURVEYS,
    "application_audit": APPLICATION_AUDIT,
    "survey_audit": SURVEY_AUDIT,
    "filing_audit": FILING_AUDIT,
    "valid_filing_detail": VALID_FILING_DETAIL,
    "cooldown_rule_comparison": COOLDOWN_RULE_COMPARISON,
    "repeat_applicants_across_banks": REPEAT_APPLICANTS_ACROSS_BANKS,
    "address_use_counts": ADDRESS_USE_COUNTS,
    "overused_addresses": OVERUSED_ADDRESSES,
    "shared_phones": SHARED_PHONES,
    "survey_gate_summary": SURVEY_GATE_SUMMARY,
    "manager_filing_rejection_rates": MANAGER_FILING_REJECTION_RATES,
    "nth_application_per_code_month": NTH_APPLICATION_PER_CODE_MONTH,
    "qr_month_qualification": QR_MONTH_QUALIFICATION,
    "bank_daily_points": BANK_DAILY_POINTS,
    "final_campaign_standings": FINAL_CAMPAIGN_STANDINGS,
    "manager_cumulative_points": MANAGER_CUMULATIVE_POINTS,
    "roster_reconciliation": ROSTER_RECONCILIATION,
    "data_quality_report": DATA_QUALITY_REPORT,
    "valid_survey_detail": VALID_SURVEY_DETAIL,
    "valid_application_detail": VALID_APPLICATION_DETAIL,
    "monthly_scorecard": MONTHLY_SCORECARD,
    "manager_weekly_points": MANAGER_WEEKLY_POINTS,
    "tasks_ingest": TASKS_INGEST,
    "filings_ingest": FILINGS_INGEST,
    "roster_ingest": ROSTER_INGEST,
    "decoded_filing_phones": DECODED_FILING_PHONES,
    "burst_episodes": BURST_EPISODES,
    "qr_code_month_funnel": QR_CODE_MONTH_FUNNEL,
    "qr_month_applications": QR_MONTH_APPLICATIONS,
}
