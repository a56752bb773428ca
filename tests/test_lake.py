"""The metric refresh publishes a whole set; the serving sync skips, fails and continues per metric."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

import shopflow.plans.serving as serving
from shopflow.operators import views
from shopflow.operators.points import upsert_points
from shopflow.plans import jobs
from shopflow.plans.refresh import METRIC_NAMES, refresh_metrics
from shopflow.schema import POINT, POINT_COLUMNS
from shopflow.session import read_table
from shopflow.sources.lake import latest_run, scan_metric_table
from shopflow.sources.log import stream_log
from shopflow.sources.points import scan_points
from tests.fixtures import CLEAN, DIRTY, log_frame, write_tables


@pytest.fixture(scope="module")
def tables(spark):
    return write_tables(spark, CLEAN + DIRTY)


def test_refresh_writes_thirteen_tables_equal_to_the_queries(spark, tables):
    root = tempfile.mkdtemp(prefix="shopflow-metrics-")
    counts = {r.metric: r.rows for r in refresh_metrics(spark, read_table(spark, tables, "shop_events"), root).collect()}
    assert list(counts) == METRIC_NAMES
    for name in METRIC_NAMES:
        stored = scan_metric_table(spark, root, name)
        direct = getattr(jobs, name)(spark, tables)
        assert stored.count() == counts[name] == direct.count(), name
        assert stored.exceptAll(direct).count() == 0, name


def test_second_refresh_gives_equal_tables_and_switches_runs(spark, tables):
    root = tempfile.mkdtemp(prefix="shopflow-metrics-")
    raw = read_table(spark, tables, "shop_events")
    refresh_metrics(spark, raw, root, run="20260101T000000-a")
    first = {n: scan_metric_table(spark, root, n).collect() for n in METRIC_NAMES}
    refresh_metrics(spark, raw, root, run="20260101T000001-b")
    assert latest_run(spark, root) == "20260101T000001-b"
    for name in METRIC_NAMES:
        again = scan_metric_table(spark, root, name).collect()
        assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, first[name]), key=repr)


def test_unpublished_run_is_invisible(spark, tables):
    root = tempfile.mkdtemp(prefix="shopflow-metrics-")
    assert latest_run(spark, root) is None
    assert scan_metric_table(spark, root, "aov") is None


def test_sync_skips_missing_and_continues_after_a_failure(spark, tables, monkeypatch):
    work = tempfile.mkdtemp(prefix="shopflow-sync-")
    root, store = f"{work}/metrics", f"{work}/points"
    refresh_metrics(spark, read_table(spark, tables, "shop_events"), root)
    real = serving.sync_metric

    def failing(metric, name, *args):
        if name == "aov":
            raise RuntimeError("conversion failed")   # a simulated failure
        return real(metric, name, *args)

    monkeypatch.setattr(serving, "sync_metric", failing)
    status = {r.metric: (r.points, r.status) for r in serving.sync_serving(spark, root, store, "2026-03-01 00:00:00", 7).collect()}
    assert status["aov"] == (0, "failed")
    assert status["funnel_counts"] == (3, "written")
    assert status["revenue_per_day"] == (4, "written")
    stored = scan_points(spark, store, "batch")
    assert stored.where(F.col("measurement") == "aov").count() == 0
    assert {r.write_seq for r in stored.select("write_seq").distinct().collect()} == {7}
    total = sum(p for p, s in status.values())
    assert stored.count() == total


def test_later_sync_replaces_values(spark, tables):
    work = tempfile.mkdtemp(prefix="shopflow-sync-")
    root, store = f"{work}/metrics", f"{work}/points"
    refresh_metrics(spark, read_table(spark, tables, "shop_events"), root)
    serving.sync_serving(spark, root, store, "2026-03-01 00:00:00", 1)
    serving.sync_serving(spark, root, store, "2026-03-02 00:00:00", 2)
    pts = scan_points(spark, store)
    stored = pts.count()
    daily = views.batch_revenue_daily(pts).collect()
    assert [(r.time.day, r.value) for r in daily] == [(25, 160.49), (26, 70.01)]
    latest = views.latest_funnel_counts(pts).collect()
    assert {r.time.day for r in latest} == {2}
    # Replaying sync 2 appends identical rows, which the resolution collapses.
    resolved = upsert_points(scan_points(spark, store)).count()
    serving.sync_serving(spark, root, store, "2026-03-02 00:00:00", 2)
    assert scan_points(spark, store).count() > stored
    assert upsert_points(scan_points(spark, store)).count() == resolved


def test_sync_of_an_empty_lake_skips_every_metric_with_no_rows(spark):
    empty = write_tables(spark, [])
    work = tempfile.mkdtemp(prefix="shopflow-sync-")
    refresh_metrics(spark, read_table(spark, empty, "shop_events"), f"{work}/metrics")
    status = {r.metric: r.status for r in serving.sync_serving(spark, f"{work}/metrics", f"{work}/points", "2026-03-01", 1).collect()}
    assert status["revenue_per_day"] == "skipped"
    assert status["funnel_counts"] == "written"      # three zero counts are still points
    assert status["aov"] == "skipped"                # a NULL mean gives no point


def test_concurrent_refreshes_both_commit(spark, tables):
    from concurrent.futures import ThreadPoolExecutor

    root = tempfile.mkdtemp(prefix="shopflow-metrics-")
    raw = read_table(spark, tables, "shop_events")
    runs = ["20260101T000000-a", "20260101T000001-b"]
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda r: refresh_metrics(spark, raw, root, run=r, parallel=2), runs))
    assert latest_run(spark, root) == runs[1]
    for run in runs:
        assert scan_metric_table(spark, root, "funnel_counts", run).count() == 3


def assert_same_metrics(spark, one, other):
    for name in METRIC_NAMES:
        a, b = scan_metric_table(spark, one, name), scan_metric_table(spark, other, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_incremental_refresh_equals_a_full_one_with_late_events(spark):
    from shopflow.sources.log import parse_log
    from tests.fixtures import log_frame

    # Made-up lakes: two days, then a third day, then a late copy of an event of the first day.
    steps = [
        CLEAN[:8] + ['{"id":"o1","timestamp":"2026-02-20"}'],
        CLEAN + DIRTY[:-1] + ['{"id":"o1","timestamp":"2026-02-20"}'],
        CLEAN + DIRTY[:-1] + ['{"id":"o1","timestamp":"2026-02-20"}'] * 2,
    ]
    incremental = tempfile.mkdtemp(prefix="shopflow-metrics-")
    recomputed = []
    for i, messages in enumerate(steps):
        lake = parse_log(log_frame(spark, messages))
        refresh_metrics(spark, lake, incremental, run=f"20260101T00000{i}-a", since_day="2026-02-26")
        full = tempfile.mkdtemp(prefix="shopflow-metrics-")
        refresh_metrics(spark, lake, full)
        assert_same_metrics(spark, incremental, full)
        rollup = spark.read.parquet(f"{incremental}/_rollup/run=20260101T00000{i}-a")
        recomputed.append(sorted(r.day for r in rollup.select("day").distinct().collect()))
    assert recomputed == [["2026-02-20", "2026-02-25"], ["2026-02-26"], ["2026-02-20", "2026-02-26"]]


def test_sync_since_rewrites_recent_series_and_whole_snapshots(spark, tables):
    work = tempfile.mkdtemp(prefix="shopflow-sync-")
    root, store = f"{work}/metrics", f"{work}/points"
    refresh_metrics(spark, read_table(spark, tables, "shop_events"), root)
    status = {r.metric: r.points for r in serving.sync_serving(
        spark, root, store, "2026-03-01", 3, since="2026-02-26").collect()}
    assert status["revenue_per_day"] == 2           # only 2026-02-26: revenue and orders
    assert status["events_per_hour"] == 3           # hours 00, 09 and 10 of 2026-02-26
    assert status["funnel_counts"] == 3             # snapshots are whole
    days = {r.time.day for r in scan_points(spark, store).where(F.col("measurement") == "revenue_per_day").collect()}
    assert days == {26}


def test_compacted_point_store_answers_like_the_full_one(spark, tables):
    from shopflow.sources.points import compact_points
    from shopflow.streaming.live import live_points
    from shopflow.sources.points import write_points
    from tests.fixtures import log_frame

    work = tempfile.mkdtemp(prefix="shopflow-compact-")
    root, store = f"{work}/metrics", f"{work}/points"
    refresh_metrics(spark, read_table(spark, tables, "shop_events"), root)
    serving.sync_serving(spark, root, store, "2026-03-01 00:00:00", 100)
    write_points(live_points(log_frame(spark, CLEAN), "2026-03-10", 0), store, "speed", "sales")
    assert compact_points(spark, store, writing=False) == 0
    serving.sync_serving(spark, root, store, "2026-03-02 00:00:00", 101)
    write_points(live_points(log_frame(spark, CLEAN + DIRTY), "2026-03-10", 1), store, "speed", "sales")
    fast = scan_points(spark, store)
    written = [spark.read.schema(POINT).parquet(f"{store}/generation={n}").select(*POINT_COLUMNS) for n in (0, 1)]
    full = written[0].union(written[1])
    a, b = upsert_points(full), upsert_points(fast)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    for name, panel in views.PANELS.items():
        x, y = panel(full), panel(fast)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, name


def test_a_later_sync_with_defaults_replaces_a_higher_value(spark):
    store = f"{tempfile.mkdtemp(prefix='shopflow-sync-')}/points"
    without_largest = [m for m in CLEAN if '"total":100.5' not in m]
    for messages, mean in ((CLEAN, 73.5), (without_largest, 60.0)):
        jobs.sync_serving_layer(spark, write_tables(spark, messages), store=store).collect()
        assert [r.value for r in views.latest_aov(scan_points(spark, store)).collect()] == [mean]


def test_an_update_publishes_days_that_got_events_and_retries_failed_metrics(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="shopflow-update-")
    places = (f"{work}/lake", f"{work}/checkpoint", f"{work}/metrics", f"{work}/points")

    def update(messages, as_of, write_seq):
        log_frame(spark, messages).coalesce(1).write.mode("append").parquet(f"{work}/log")
        status = serving.update_batch_layer(stream_log(spark, f"{work}/log"), *places, as_of, write_seq).collect()
        stored = scan_points(spark, places[-1], "batch")
        days = stored.where((F.col("write_seq") == write_seq) & F.col("measurement").isin("events_per_day", "events_per_hour"))
        return {r.metric: r.status for r in status}, {(r.measurement, r.time.day, r.value) for r in days.collect()}

    assert update(CLEAN, "2026-03-01", 1)[1] >= {("events_per_day", 25, 8.0), ("events_per_day", 26, 2.0)}

    real = serving.sync_metric

    def fail(metric, name, *args):
        if name == "events_per_hour":
            raise OSError("store unavailable")  # a simulated failure
        return real(metric, name, *args)

    monkeypatch.setattr(serving, "sync_metric", fail)
    status, days = update([CLEAN[0]], "2026-03-02", 2)       # a late event of the older day
    assert status["events_per_hour"] == "failed" and days == {("events_per_day", 25, 9.0)}
    monkeypatch.setattr(serving, "sync_metric", real)
    status, days = update([DIRTY[0]], "2026-03-03", 3)       # nothing new with a time
    assert days == {("events_per_hour", 25, 6.0), ("events_per_hour", 25, 3.0)}
    assert status["events_per_day"] == "skipped" and status["aov"] == "written"
