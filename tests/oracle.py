"""Compare Spark results with reference SQL run in DuckDB over the same Parquet tables."""

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("txn_feed", "terminal_feed", "blacklist_feed", "client_snapshot", "account_snapshot",
          "card_snapshot")


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return "<null>"
    if isinstance(v, float):
        return f"{v:.6f}"
    if isinstance(v, decimal.Decimal):
        return f"{v:.2f}"
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def rows_of_spark(df):
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(folder, sql):
    con = duck(folder)
    return sorted(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, folder, sql):
    got = rows_of_spark(df)
    want = rows_of_sql(folder, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
