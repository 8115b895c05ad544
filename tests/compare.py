"""Order-insensitive comparison of query results from Spark and DuckDB."""

import datetime as dt
import math
from decimal import Decimal

RAW_TABLES = [
    "banks", "products", "questions", "managers", "roster", "qr_codes", "applicants", "tasks",
    "answers", "photos", "hidden_items", "filings", "filing_visits", "signups",
]


def duckdb_rows(root, sql):
    import duckdb

    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, (dt.datetime, dt.date, str)):
        return value
    return value


def canonical(cols, rows, order):
    index = [cols.index(c) for c in order]
    out = [tuple(normalize(r[i]) for i in index) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, ref_cols, ref_rows):
    cols = spark_df.columns
    assert sorted(cols) == sorted(ref_cols), (cols, ref_cols)
    got = canonical(cols, [tuple(r) for r in spark_df.collect()], cols)
    want = canonical(ref_cols, ref_rows, cols)
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:5]
        extra = [r for r in got if r not in want_set][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; columns {cols}\nmissing: {missing}\nextra: {extra}"
        )
