"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLE_NAMES = ["catalog", "users", "professionals", "pro_skills", "pro_payment_methods",
               "live_locations", "addresses", "services", "reviews", "favorites", "messages",
               "requests", "delete_orders", "pro_locations"]


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        f = os.path.join(path, f"{name}.parquet")
        if os.path.exists(f):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows, duck_rows, digits: int = 4):
    """Multiset equality; floats compared with a small tolerance."""
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    left = sorted((tuple(_norm(x, 12) for x in r) for r in spark_rows),
                  key=lambda r: _key(_norm(r, digits)))
    right = sorted((tuple(_norm(x, 12) for x in r) for r in duck_rows),
                   key=lambda r: _key(_norm(r, digits)))
    for a, b in zip(left, right):
        assert _close(a, b), f"\nspark: {a}\nduck:  {b}"


def check_against_sql(df, sql: str, path: str, digits: int = 4):
    con = duck(path)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert list(df.columns) == cols, (df.columns, cols)
    assert_same_rows(rows_of_spark(df), expected, digits)
    return len(expected)
