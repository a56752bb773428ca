"""Each table-level job equals its independent DuckDB query on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from shopflow.plans import jobs, jobs_sql
from tests.compare import assert_same_rows, duck_rows

# job name -> DuckDB query
CASES = {
    name: getattr(jobs_sql, f"{name.upper()}_SQL")
    for name in [
        "timed_events", "order_lines", "live_events",
        "events_by_type", "events_per_day", "events_per_hour", "top_viewed_products",
        "top_viewed_per_hour", "top_products_by_qty", "revenue_per_day", "revenue_per_hour",
        "aov", "avg_items_per_order", "top_users", "funnel_counts", "funnel_ratios", "funnel_users",
        "points_revenue_per_day", "points_revenue_per_hour", "points_events_per_day",
        "points_events_per_hour", "points_top_viewed_per_hour", "points_events_by_type",
        "points_top_viewed_products", "points_top_products_by_qty", "points_aov",
        "points_avg_items_per_order", "points_top_users", "points_funnel_counts",
        "points_funnel_ratios", "points_sales", "upsert_points",
        "select_series_range", "batch_revenue_hourly", "live_revenue_hourly",
        "batch_revenue_daily", "batch_events_hourly", "live_events_hourly",
        "latest_events_by_type", "live_events_by_type", "live_total_by_product",
        "latest_products_by_qty", "latest_funnel_counts", "latest_funnel_ratios", "latest_aov",
        "live_mean_total", "latest_top_users", "live_count_by_user", "latest_snapshot",
        "unified_revenue_hourly", "unified_revenue_daily", "unified_events_hourly", "unified_events_by_type",
        "top_products_by_revenue", "live_top_users", "live_aov", "live_funnel_counts", "top_k_viewed_per_hour",
        "dedup_events", "rejected_messages", "product_funnel", "user_sessions",
        "run_batch_layer", "live_aggregates_by_window_end", "compare_layers_hourly",
    ]
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name):
    for sf in ("sf0.01",):
        tables = f"{data_dir}/{sf}"
        result = getattr(jobs, name)(spark, tables)
        duck = duck_rows(tables, CASES[name])
        assert_same_rows(result.collect(), duck, result.columns)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_rows(spark, data_dir, name):
    tables = f"{data_dir}/odd"
    result = getattr(jobs, name)(spark, tables)
    assert_same_rows(result.collect(), duck_rows(tables, CASES[name]), result.columns)
