"""Points: rewrite resolution, latest values, the newest snapshot, panels and line protocol.

Point rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shopflow.operators import points as pt
from shopflow.operators import views
from shopflow.plans.export import line_protocol
from shopflow.schema import POINT
from tests.fixtures import points_frame


def test_upsert_keeps_latest_write(spark):
    resolved = pt.upsert_points(points_frame(spark))
    assert resolved.count() == 5
    revenue = resolved.where(F.col("measurement") == "revenue_per_day").collect()
    assert [(r.value, r.write_seq) for r in revenue] == [(160.49, 2)]


def test_upsert_is_idempotent_and_collapses_copies(spark):
    pts = points_frame(spark)
    doubled = pts.unionByName(pts)
    once = pt.upsert_points(doubled)
    twice = pt.upsert_points(once)
    assert once.count() == 5
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_upsert_breaks_ties_on_value(spark):
    t = dt.datetime(2026, 2, 25, 12)
    rows = [("speed", "sales", "total", "compra", "none", None, None, None, t, v, False, 3)
            for v in (10.0, 30.0, 20.0)]
    resolved = pt.upsert_points(spark.createDataFrame(rows, POINT)).collect()
    assert [r.value for r in resolved] == [30.0]


def test_latest_top_users_keeps_stale_members(spark):
    got = views.latest_top_users(points_frame(spark)).collect()
    assert [(r.user_id, r.value) for r in got] == [("1", 6.0), ("3", 5.0), ("2", 3.0)]


def test_latest_snapshot_drops_stale_members(spark):
    got = views.latest_snapshot(points_frame(spark), "top_users").collect()
    assert sorted((r.user_id, r.value) for r in got) == [("1", 6.0), ("3", 5.0)]
    assert views.latest_snapshot(points_frame(spark), "nothing").count() == 0


def _speed(spark, rows):
    return spark.createDataFrame(
        [("speed", "sales", f, et, p, None, None, None, dt.datetime.fromisoformat(t), v, False, s)
         for f, et, p, t, v, s in rows],
        POINT,
    )


def test_live_windows_end_clipped_to_stop(spark):
    pts = _speed(spark, [
        ("total", "compra", "none", "2026-02-25 10:10:00", 5.0, 1),
        ("total", "compra", "none", "2026-02-25 10:50:00", 7.0, 1),
        ("total", "compra", "none", "2026-02-25 11:20:00", 1.0, 1),
        ("total", "compra", "none", "2026-02-25 11:40:00", 9.0, 1),   # at stop: excluded
    ])
    got = views.live_revenue_hourly(pts, "2026-02-25 10:00:00", "2026-02-25 11:30:00").collect()
    assert sorted((r.time, r.value, r.layer) for r in got) == [
        (dt.datetime(2026, 2, 25, 11, 0), 12.0, "speed"),
        (dt.datetime(2026, 2, 25, 11, 30), 1.0, "speed"),
    ]


def test_live_count_by_user_is_one_group(spark):
    pts = _speed(spark, [
        ("quantity", "view_product", "1001", "2026-02-25 10:10:00", 0.0, 1),
        ("quantity", "compra", "none", "2026-02-25 10:20:00", 0.0, 1),
        ("total", "compra", "none", "2026-02-25 10:20:00", 5.0, 1),
    ])
    assert [tuple(r) for r in views.live_count_by_user(pts).collect()] == [(None, 2)]
    assert views.latest_aov(pts).count() == 0


def test_metric_points_skip_nulls_and_stamp_seconds(spark):
    metric = spark.createDataFrame([(None,)], "avg_order_value double")
    assert pt.metric_points(metric, pt.POINT_SPECS["aov"], "2026-03-01 10:00:00.75").count() == 0
    metric = spark.createDataFrame([(12.5,)], "avg_order_value double")
    got = pt.metric_points(metric, pt.POINT_SPECS["aov"], "2026-03-01 10:00:00.75").first()
    assert got.time == dt.datetime(2026, 3, 1, 10, 0, 0) and got.value == 12.5 and not got.is_int
    users = spark.createDataFrame([(None, 3), (7, 2)], "user_id bigint, total_eventos bigint")
    tags = sorted(r.user_id for r in pt.metric_points(users, pt.POINT_SPECS["top_users"], "2026-03-01").collect())
    assert tags == ["7", "none"]


FLOATS = [100.0, 0.1, 1e7, 12345678.9, 1e-5, 1e-4, 0.001, 1e16, 1.5e300, -12.5, 0.30000000000000004,
          123456789.125, 9999999.0, 1e15, 123.0, 5.0e-5, 2.5e-7, -0.0, 0.0, 1.7976931348623157e308,
          1e23, 2e-3, 1 / 3, 2 / 3, 9007199254740993.0, 2.2250738585072014e-308, 8.41e21, 5e-310]


def test_float_text_reads_back_and_matches_repr(spark):
    rows = [("m", "f", None, None, None, None, None, dt.datetime(2026, 1, 1), v, False, 1, "batch")
            for v in FLOATS]
    pts = spark.createDataFrame(rows, "measurement string, field string, event_type string, "
                                "product_id string, ratio string, stage string, user_id string, "
                                "time timestamp, value double, is_int boolean, write_seq bigint, layer string")
    lines = [r.line for r in line_protocol(pts).collect()]
    texts = [ln.split(" ")[1].split("=", 1)[1] for ln in lines]
    for v, text in zip(FLOATS, texts):
        assert float(text) == v or (math.isnan(v) and text == "nan")
        assert text == repr(v)


def test_line_protocol_layout_and_escaping(spark):
    t = dt.datetime(2026, 2, 25, 10, 5, 7, 123456)
    rows = [("speed", "sales", "total", "compra ", "none", None, None, None, t, 59.99, False, 1),
            ("batch", "top users", "total_events", None, None, "1,2=3", None, None, t, 6.0, True, 2)]
    pts = spark.createDataFrame(rows, POINT)
    ns = [r.line for r in line_protocol(pts, "ns").collect()]
    assert ns == [
        "sales,event_type=compra\\ ,product_id=none total=59.99 1772013907123456000",
        "top\\ users,user_id=1\\,2\\=3 total_events=6i 1772013907123456000",
    ]
    s = [r.line for r in line_protocol(pts, "s").collect()]
    assert s[0].endswith(" 1772013907")
    with pytest.raises(ValueError):
        line_protocol(pts, "ms")
