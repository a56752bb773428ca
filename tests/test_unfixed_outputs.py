"""Queries without an SQL formulation, checked against a plain batch computation of the same result."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from shopflow.operators import views
from shopflow.operators.points import as_stored
from shopflow.plans import jobs
from shopflow.plans.dashboard import COLUMNS, dashboard
from tests.compare import assert_same_rows


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_live_point_stream_equals_batch_sales_points(spark, sf001):
    streamed = jobs.live_points_stream(spark, sf001)
    [written] = streamed.select("write_seq").distinct().collect()
    batch = as_stored(jobs.points_sales(spark, sf001), "speed", written.write_seq)
    assert same(streamed, batch)


@pytest.mark.parametrize("stop", ["2026-03-05 10:20:00", None])
def test_dashboard_stacks_the_fifteen_panels(spark, sf001, stop):
    points = spark.read.parquet(f"{sf001}/series_points.parquet")
    # Made-up live points with a user tag, which the speed layer doesn't write, to fill the user ranking.
    users = points.where("layer = 'speed'").limit(200).withColumn(
        "user_id", (F.hash("time", "field") % 30).cast("string"))
    points = points.unionByName(users)
    stacked = dashboard(points, "2026-02-01", stop).collect()
    assert {row.panel for row in stacked} == set(views.PANELS)
    for name, panel in views.PANELS.items():
        alone = panel(points, "2026-02-01", stop)
        shown = [c for c in COLUMNS if c in alone.columns]
        part = [tuple(row[c] for c in shown) for row in stacked if row.panel == name]
        assert all(row[c] is None for row in stacked if row.panel == name for c in COLUMNS if c not in shown)
        assert_same_rows(part, (shown, alone.select(*shown).collect()))


def test_dashboard_resolves_each_layer_once(spark, sf001):
    out = io.StringIO()
    with redirect_stdout(out):
        jobs.dashboard_refresh(spark, sf001).explain()
    assert out.getvalue().count("FileScan") == 2


def test_watermark_drops_nothing_within_one_batch(spark, sf001):
    assert same(jobs.stream_hourly_watermarked(spark, sf001), jobs.stream_late_events(spark, sf001))


def test_preview_shows_the_parsed_log(spark, sf001):
    shown = jobs.parse_log_preview(spark, sf001)
    assert same(shown, jobs.ingest_log_to_lake(spark, sf001))
