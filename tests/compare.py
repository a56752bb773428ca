"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("shop_events", "event_log", "series_points")


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if isinstance(v, dict):
        return ("row", tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("row", tuple(_norm(x) for x in v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("val", v)


def _key(row):
    return repr(tuple(_norm(v) for v in row))


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if a and a[0] == "num" and b[0] == "num":
            x, y = a[1], b[1]
            if x is None or y is None:
                return x is y
            return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
        return all(_close(x, y) for x, y in zip(a, b))
    return False


def assert_same_rows(spark_rows, duck, columns=None):
    dcols, drows = duck
    if columns is not None:
        assert list(columns) == list(dcols), (columns, dcols)
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=repr)
    right = sorted((tuple(_norm(v) for v in r) for r in drows), key=repr)
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from DuckDB"
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
