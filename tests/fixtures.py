"""Small made-up inputs: clean events, dirty log lines and repeated point syncs.

All rows here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shopflow.schema import LOG, POINT
from shopflow.sources.log import parse_log

# Ten clean events over all five types, hour and day edges, a repeated product
# in one order, ties, and a funnel ratio above 1.
CLEAN = [
    '{"id":"e01","timestamp":"2026-02-25T10:05:00.000001","data":{"event_type":"view_product","user_id":1,"product_id":1001}}',
    '{"id":"e02","timestamp":"2026-02-25T10:15:00.250000","data":{"event_type":"view_product","user_id":2,"product_id":1001}}',
    '{"id":"e03","timestamp":"2026-02-25T10:20:00","data":{"event_type":"view_product","user_id":1,"product_id":1002}}',
    '{"id":"e04","timestamp":"2026-02-25T10:30:00","data":{"event_type":"agregar_carrito","user_id":1,"product_id":1001,"quantity":2}}',
    '{"id":"e05","timestamp":"2026-02-25T10:59:59.999999","data":{"event_type":"compra","user_id":1,"items":[{"product_id":1001,"quantity":2},{"product_id":1002,"quantity":1}],"total":100.5}}',
    '{"id":"e06","timestamp":"2026-02-25T11:00:00","data":{"event_type":"modificar_carrito","user_id":2,"product_id":1002,"quantity":5}}',
    '{"id":"e07","timestamp":"2026-02-25T11:10:00","data":{"event_type":"eliminar_carrito","user_id":2,"product_id":1002}}',
    '{"id":"e08","timestamp":"2026-02-25T11:30:00","data":{"event_type":"compra","user_id":2,"items":[{"product_id":1002,"quantity":3},{"product_id":1002,"quantity":1},{"product_id":1003,"quantity":1}],"total":59.99}}',
    '{"id":"e09","timestamp":"2026-02-26T00:00:00","data":{"event_type":"view_product","user_id":3,"product_id":1003}}',
    '{"id":"e10","timestamp":"2026-02-26T09:45:00","data":{"event_type":"compra","user_id":3,"items":[{"product_id":1003,"quantity":2}],"total":60.01}}',
]

# Malformed JSON, a bad time, a purchase without items, one with empty items
# and no total, a missing payload, a mistyped user, and a resent e01.
DIRTY = [
    "{oops",
    '{"id":"x2","timestamp":"nope","data":{"event_type":"view_product","user_id":1,"product_id":1001}}',
    '{"id":"x3","timestamp":"2026-02-26T10:00:00","data":{"event_type":"compra","user_id":1,"total":10.0}}',
    '{"id":"x4","timestamp":"2026-02-26T10:01:00","data":{"event_type":"compra","user_id":1,"items":[]}}',
    '{"id":"x5","timestamp":"2026-02-26T10:02:00"}',
    '{"id":"x6","timestamp":"2026-02-26T10:03:00","data":{"event_type":"view_product","user_id":"42","product_id":1001}}',
    CLEAN[0],
]


def _t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


# Two syncs of top users and daily revenue; the second drops user 2.
SYNCS = [
    (1, "top_users", "total_events", {"user_id": "1"}, "2026-02-25 12:00:00", 4.0, True),
    (1, "top_users", "total_events", {"user_id": "2"}, "2026-02-25 12:00:00", 3.0, True),
    (2, "top_users", "total_events", {"user_id": "1"}, "2026-02-25 13:00:00", 6.0, True),
    (2, "top_users", "total_events", {"user_id": "3"}, "2026-02-25 13:00:00", 5.0, True),
    (1, "revenue_per_day", "revenue", {}, "2026-02-25 00:00:00", 100.5, False),
    (2, "revenue_per_day", "revenue", {}, "2026-02-25 00:00:00", 160.49, False),
]


def log_frame(spark: SparkSession, lines: list[str], start: str = "2026-03-01 00:00:00"):
    """Messages in the broker's layout, one partition, offsets in list order."""
    base = _t(start)
    rows = [
        (None, line.encode("utf-8"), "shop-events", 0, i, base + dt.timedelta(seconds=i))
        for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, LOG)


def points_frame(spark: SparkSession, syncs=SYNCS, layer: str = "batch"):
    rows = []
    for seq, meas, field, tags, time, value, is_int in syncs:
        rows.append(
            (layer, meas, field, tags.get("event_type"), tags.get("product_id"), tags.get("user_id"),
             tags.get("stage"), tags.get("ratio"), _t(time), value, is_int, seq)
        )
    return spark.createDataFrame(rows, POINT)


def write_tables(spark: SparkSession, lines: list[str], points=None) -> str:
    """A folder of tables like the real ones, built from made-up log lines."""
    folder = tempfile.mkdtemp(prefix="shopflow-fixture-")
    log = log_frame(spark, lines)
    log.coalesce(1).write.parquet(os.path.join(folder, "event_log.parquet"))
    parse_log(log).coalesce(1).write.parquet(os.path.join(folder, "shop_events.parquet"))
    pts = points if points is not None else points_frame(spark)
    pts.coalesce(1).write.parquet(os.path.join(folder, "series_points.parquet"))
    return folder


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def empty_log(spark: SparkSession):
    return spark.createDataFrame([], LOG).select(F.col("*"))
