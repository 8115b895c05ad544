"""Reference statements (DuckDB dialect) of the investigations that search for likeness or order.

They compare every row with every other, where the Spark plans look for shared keys, cells or
neighbours in time. Tables are views under their own names.
"""

from __future__ import annotations

from campaignlens.plans.reference_sql import ADMITTED_CTE, CAMPAIGN_FILINGS_CTE, _decode

WHITE_SPACE = r"[\t-\r\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _plain(text: str) -> str:
    return f"regexp_replace(translate({text}, '０１２３４５６７８９', '0123456789'), '{WHITE_SPACE}', '', 'g')"


def _number(phone: str) -> str:
    read = f"CASE WHEN {phone} LIKE '1%' THEN {phone} ELSE coalesce({_decode(phone)}, {phone}) END"
    bare = f"regexp_replace({_plain(read)}, '^\\+86', '')"
    return f"CASE WHEN regexp_full_match({bare}, '1[0-9]{{10}}') THEN {bare} END"


FILINGS_AT_ONE_PLACE = "WITH " + CAMPAIGN_FILINGS_CTE + """,
visits AS (
    SELECT c.filing_id, c.creator, radians(v.longitude) AS x, radians(v.latitude) AS y, v.address
    FROM campaign c JOIN filing_visits v ON v.filing_id = c.filing_id
    WHERE c.creator IS NOT NULL AND v.latitude BETWEEN -90 AND 90 AND v.longitude BETWEEN -180 AND 180
      AND NOT (v.latitude = 0 AND v.longitude = 0)
)
SELECT a.filing_id, a.creator, count(*) AS nearby, count(DISTINCT b.address) AS addresses
FROM visits a JOIN visits b ON b.creator = a.creator
 AND 2 * 6371008.8 * asin(sqrt(sin((a.y - b.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((a.x - b.x) / 2) ** 2)) <= 50
GROUP BY a.filing_id, a.creator HAVING count(*) > 8"""

RESPELLED_ADDRESSES = "WITH RECURSIVE " + CAMPAIGN_FILINGS_CTE + f""",
used AS (
    SELECT c.creator, v.address, count(*) AS uses, {_plain('v.address')} AS text
    FROM campaign c JOIN filing_visits v ON v.filing_id = c.filing_id
    WHERE c.creator IS NOT NULL AND v.address NOT IN ('null', 'undefined') GROUP BY ALL
),
spelled AS (
    SELECT *, regexp_extract_all(text, '[0-9]+') AS numbers,
           list_distinct(list_transform(range(1, length(text)), lambda i: substr(text, i, 2))) AS pairs
    FROM used
),
links AS (
    SELECT a.creator, a.address AS a, b.address AS b FROM spelled a JOIN spelled b ON b.creator = a.creator
    WHERE a.text = b.text
       OR (a.numbers = b.numbers AND len(a.pairs) > 0 AND len(b.pairs) > 0
           AND 10 * len(list_intersect(a.pairs, b.pairs))
               >= 6 * (len(a.pairs) + len(b.pairs) - len(list_intersect(a.pairs, b.pairs))))
),
reached AS (
    SELECT creator, a, b FROM links
    UNION
    SELECT r.creator, r.a, l.b FROM reached r JOIN links l ON l.creator = r.creator AND l.a = r.b
)
SELECT r.creator, r.a AS address, min(r.b) AS group_address, any_value(o.uses) AS uses, sum(u.uses) AS group_uses
FROM reached r JOIN used u ON u.creator = r.creator AND u.address = r.b
JOIN used o ON o.creator = r.creator AND o.address = r.a
GROUP BY r.creator, r.a HAVING count(*) > 1 AND sum(u.uses) > 8"""

NUMBERED_CTE = ADMITTED_CTE + "," + CAMPAIGN_FILINGS_CTE + f""",
applied AS (SELECT *, {_number('mobile')} AS number FROM admitted),
filed AS (
    SELECT c.filing_id, c.creator_id, c.c_time, coalesce({_number('v.mobile')}, {_number('c.phone')}) AS number
    FROM campaign c LEFT JOIN filing_visits v ON v.filing_id = c.filing_id
)"""

APPLICATION_PRIOR_FILING = "WITH " + NUMBERED_CTE + """,
ranked AS (
    SELECT a.task_id, a.credited_manager, a.apply_time, f.*,
           row_number() OVER (PARTITION BY a.task_id ORDER BY f.c_time DESC NULLS LAST, f.filing_id DESC) AS place
    FROM applied a LEFT JOIN filed f ON f.number = a.number AND f.c_time <= a.apply_time
)
SELECT task_id, filing_id, creator_id AS manager_id, c_time AS filing_time,
       date_diff('second', c_time, apply_time) // 86400 AS days, creator_id = credited_manager AS same_manager
FROM ranked WHERE place = 1"""

CUSTOMER_FUNNEL = "WITH " + NUMBERED_CTE + """,
second AS (
    SELECT f.number, f.c_time, min(a.apply_time) AS applied_at
    FROM filed f LEFT JOIN applied a
      ON a.number = f.number AND a.apply_time BETWEEN f.c_time AND f.c_time + INTERVAL 720 HOUR
    WHERE f.number IS NOT NULL GROUP BY ALL
),
third AS (
    SELECT s.number, s.c_time, s.applied_at, min(a.research_over_time) AS surveyed_at
    FROM second s LEFT JOIN applied a
      ON a.number = s.number AND a.research_over_time BETWEEN s.applied_at AND s.c_time + INTERVAL 720 HOUR
    GROUP BY ALL
),
steps AS (
    SELECT *, 1 + (applied_at IS NOT NULL)::INT + (surveyed_at IS NOT NULL)::INT AS stage,
           row_number() OVER (PARTITION BY number ORDER BY (applied_at IS NOT NULL)::INT + (surveyed_at IS NOT NULL)::INT DESC, c_time) AS place
    FROM third
)
SELECT number, stage, c_time AS filing_time, coalesce(surveyed_at, applied_at, c_time) AS reached_at
FROM steps WHERE place = 1"""

PERIOD_DISTINCT_APPLICANTS = "WITH " + ADMITTED_CTE + """,
mondays AS (SELECT CAST(unnest(range(DATE '2019-09-23', DATE '2019-12-30', INTERVAL 7 DAY)) AS DATE) AS monday),
periods AS (
    SELECT a.monday AS first_day, b.monday + 6 AS last_day FROM mondays a JOIN mondays b ON b.monday >= a.monday
)
SELECT t.bank_id, p.first_day, p.last_day, count(DISTINCT t.customer_id) AS applicants
FROM admitted t JOIN periods p ON t.apply_date BETWEEN p.first_day AND p.last_day GROUP BY ALL"""

INVESTIGATION_SQL = {
    "filings_at_one_place": FILINGS_AT_ONE_PLACE,
    "respelled_addresses": RESPELLED_ADDRESSES,
    "application_prior_filing": APPLICATION_PRIOR_FILING,
    "customer_funnel": CUSTOMER_FUNNEL,
    "period_distinct_applicants": PERIOD_DISTINCT_APPLICANTS,
}
