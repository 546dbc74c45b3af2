"""Comparison helpers shared by the tests."""

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["order_log", "payment_replies", "stock_replies", "customer_accounts", "product_accounts",
          "broker_records", "order_submissions"]


def tables(name: str) -> str:
    """A folder of stored tables under the test data root (sf0.001, sf0.01, odd, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def duck_rows(tables_dir: str, sql: str, cols):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rel.fetchall()), key=repr)
