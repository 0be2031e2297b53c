"""Comparison helpers: turn Spark and DuckDB results into comparable multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import Row

TABLES = ["book_orders", "new_orders", "shop_customers", "customer_updates", "catalog_books",
          "book_updates", "book_changes", "students", "courses", "enrollments", "staff",
          "grant_requests"]


def norm(v):
    """A hashable, order-stable form of a value (floats to 9 significant digits)."""
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return ("L",) + tuple(norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def multiset(rows) -> Counter:
    return Counter(norm(tuple(r)) for r in rows)


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def assert_same(spark_df, con, sql: str):
    """The Spark result equals the DuckDB statement's result as a multiset."""
    got_rows = spark_df.collect()
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want_rows = res.fetchall()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in want_cols]
    got, want = multiset(got_rows), multiset(want_rows)
    if got != want:
        missing = list((want - got).items())[:3]
        extra = list((got - want).items())[:3]
        raise AssertionError(f"rows differ: {len(got_rows)} vs {len(want_rows)}; "
                             f"missing {missing}; extra {extra}")
