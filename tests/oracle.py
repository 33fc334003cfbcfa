"""Helpers to compare a Spark result with its DuckDB twin as a multiset."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["accounts", "bank_rows", "card_rows", "statement_pages", "summary_pages", "ledger_exports"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(decimal.Decimal("0.01")) else str(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def duck_rows(root, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(norm(x) for x in r) for r in cur.fetchall()]


def assert_same(df, root, sql):
    cols, expected = duck_rows(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    a, b = Counter(got), Counter(expected)
    assert a == b, (f"only spark: {list((a - b).elements())[:3]}; only duckdb: {list((b - a).elements())[:3]}")
