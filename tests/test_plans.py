"""Physical plans: filters reach the scan, scans read few columns, nothing runs in Python."""

from __future__ import annotations

import inspect
import io
from contextlib import redirect_stdout

import pytest

from shopflow.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")

# Jobs that only build a plan (they start no stream and write nothing).
LAZY = [
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and name not in {"ingest_log_to_lake", "parse_log_preview", "live_points_stream", "stream_hourly",
                     "stream_late_events", "stream_hourly_watermarked", "stream_running_totals_by_type",
                     "stream_running_totals_by_user", "refresh_batch_metrics", "sync_serving_layer",
                     "publish_events"}
]


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(LAZY))
def test_no_python_evaluation(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), name


def test_type_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan(jobs.revenue_per_day(spark, sf001))
    assert "EqualTo(event_type,compra)" in text
    assert "ReadSchema: struct<timestamp:string,event_type:string,total:decimal(18,2)>" in text


def test_counting_reads_two_columns(spark, sf001):
    text = plan(jobs.events_by_type(spark, sf001))
    assert "ReadSchema: struct<timestamp:string,event_type:string>" in text


def test_series_filters_reach_the_point_scan(spark, sf001):
    text = plan(jobs.batch_revenue_hourly(spark, sf001, "2026-01-01", "2026-02-01"))
    for pushed in ("EqualTo(layer,batch)", "EqualTo(measurement,revenue_per_hour)",
                   "EqualTo(field,revenue)", "GreaterThanOrEqual(time,", "LessThan(time,"):
        assert pushed in text, pushed


def test_top_lists_avoid_a_full_sort(spark, sf001):
    for name in ("top_users", "top_viewed_products", "top_products_by_qty", "top_products_by_revenue"):
        assert "TakeOrderedAndProject" in plan(getattr(jobs, name)(spark, sf001)), name


def test_per_hour_ranking_limits_groups_before_the_window(spark, sf001):
    assert "WindowGroupLimit" in plan(jobs.top_k_viewed_per_hour(spark, sf001))


def test_newest_snapshot_broadcasts_one_row(spark, sf001):
    text = plan(jobs.latest_snapshot(spark, sf001))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


@pytest.mark.parametrize("name", ["events_by_type", "top_users", "revenue_per_hour", "top_products_by_revenue",
                                  "unified_events_by_type", "live_aov"])
def test_aggregations_hash_without_sorting(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "SortAggregate" not in text and "HashAggregate" in text


@pytest.mark.parametrize("name", ["latest_top_users", "latest_aov", "live_revenue_hourly", "live_mean_total"])
def test_only_the_rewrite_resolution_sorts(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001)).split("\n\n")[0]
    assert text.count("SortAggregate") == 2        # partial and final of the resolution


def test_rewrite_resolution_combines_before_one_shuffle(spark, sf001):
    text = plan(jobs.upsert_points(spark, sf001)).split("\n\n")[0]
    assert text.count("Exchange (") == 1
    exchange = text.index("Exchange (")
    assert "SortAggregate" in text[exchange:]      # the partial aggregate sits below the shuffle
