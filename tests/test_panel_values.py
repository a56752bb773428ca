"""Dashboard panels over a few made-up points, with values worked out by hand."""

from __future__ import annotations

import pytest

from shopflow.operators import views
from tests.fixtures import _t, points_frame

# Write sequence, measurement, field, tags, time, value, whether it is an integer.
STORED = [
    (1, "revenue_per_hour", "revenue", {}, "2026-02-25 10:00:00", 5.0, False),
    (2, "revenue_per_hour", "revenue", {}, "2026-02-25 10:00:00", 4.5, False),         # replaces 5.0
    (1, "events_per_hour", "event_count", {}, "2026-02-25 10:00:00", 7.0, True),
    (1, "events_by_type", "total", {"event_type": "compra"}, "2026-02-25 10:00:00", 9.0, True),
    (2, "events_by_type", "total", {"event_type": "compra"}, "2026-02-25 11:00:00", 8.0, True),
    (1, "events_by_type", "total", {"event_type": "compra "}, "2026-02-25 10:00:00", 1.0, True),
    (1, "top_products_by_qty", "total_qty", {"product_id": "1001"}, "2026-02-25 10:00:00", 3.0, False),
    (2, "top_products_by_qty", "total_qty", {"product_id": "1002"}, "2026-02-25 11:00:00", 2.0, False),
    (1, "funnel_counts", "count", {"stage": "views"}, "2026-02-25 10:00:00", 6.0, True),
    (2, "funnel_counts", "count", {"stage": "views"}, "2026-02-25 11:00:00", 10.0, True),
    (2, "funnel_ratios", "value", {"ratio": "view_to_buy"}, "2026-02-25 11:00:00", 0.25, False),
    (1, "aov", "avg_order_value", {}, "2026-02-25 10:00:00", 50.0, False),
    (2, "aov", "avg_order_value", {}, "2026-02-25 11:00:00", 40.0, False),
]
BUY = {"event_type": "compra", "product_id": "none"}
LIVE = [
    (1, "sales", "total", BUY, "2026-02-25 10:10:00", 10.0, False),
    (1, "sales", "total", BUY, "2026-02-25 10:20:00", 20.0, False),
    (2, "sales", "total", BUY, "2026-02-25 10:20:00", 30.0, False),                     # replaces 20.0
    (1, "sales", "quantity", BUY, "2026-02-25 10:10:00", 0.0, False),
    (1, "sales", "quantity", BUY, "2026-02-25 11:00:00", 0.0, False),
]

TEN, ELEVEN, NOON = (_t(f"2026-02-25 {hour}:00:00") for hour in (10, 11, 12))
EXPECTED = {
    "batch_revenue_hourly": {(TEN, 4.5, "batch")},
    "batch_events_hourly": {(TEN, 7.0)},
    "latest_events_by_type": {("compra", ELEVEN, 8.0), ("compra ", TEN, 1.0)},
    "latest_products_by_qty": {("1001", TEN, 3.0), ("1002", ELEVEN, 2.0)},              # 1001 is stale and stays
    "latest_funnel_counts": {("views", ELEVEN, 10.0)},
    "latest_funnel_ratios": {("view_to_buy", ELEVEN, 0.25)},
    "latest_aov": {(ELEVEN, 40.0)},
    "live_revenue_hourly": {("compra", "none", ELEVEN, 40.0, "speed")},
    "live_events_hourly": {("compra", "none", ELEVEN, 1), ("compra", "none", NOON, 1)},
    "live_mean_total": {("compra", "none", 20.0)},
}


@pytest.fixture(scope="module")
def points(spark):
    return points_frame(spark, STORED).unionByName(points_frame(spark, LIVE, "speed"))


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_panel(points, name):
    assert {tuple(row) for row in views.PANELS[name](points).collect()} == EXPECTED[name]


def test_layers_side_by_side(points):
    rows = {row.hour: tuple(row)[1:] for row in views.compare_layers_hourly(points).collect()}
    assert rows == {TEN: (7.0, 1, 4.5, 40.0, -6.0), ELEVEN: (None, 1, None, None, None)}


def test_windows_end_at_the_range_end(points):
    found = views.live_aggregates(points, "1 day", stop="2026-02-25 10:30:00").collect()
    assert [tuple(row) for row in found] == [("compra", "none", _t("2026-02-25 10:30:00"), 1, 40.0)]
