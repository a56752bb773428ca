"""Table-level jobs: each reads a folder of Parquet tables and returns one result.

Every job takes ``(spark, tables_dir)`` plus keyword parameters, reads the
tables it needs from ``tables_dir`` (``shop_events``, ``event_log``,
``series_points``) and returns a lazy DataFrame. Jobs that stream or write
keep their output under the session's shared checkpoint folder and return
what they wrote, read back.

Time parameters are UTC text or datetimes. A time range left as None is
open, so a default call covers the whole table.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import events as ev
from shopflow.operators import journeys
from shopflow.operators import metrics as m
from shopflow.operators import points as pt
from shopflow.operators import unified as un
from shopflow.operators import views as vw
from shopflow.plans.dashboard import dashboard
from shopflow.plans.export import line_protocol
from shopflow.plans.publish import publish_events as publish
from shopflow.plans.refresh import refresh_metrics
from shopflow.plans.serving import sync_serving
from shopflow.session import read_table, use_utc, work_dir
from shopflow.sources.lake import scan_raw_lake
from shopflow.sources import log as event_log
from shopflow.sources.log import parse_log, stream_table
from shopflow.sources.points import scan_points
from shopflow.streaming import aggregates as agg
from shopflow.streaming.ingest import ingest_available, lake_events
from shopflow.streaming.live import digest, start_live_points, start_preview

log = logging.getLogger(__name__)

# Fixed defaults so that repeated runs give equal results.
AS_OF = "2026-03-01 00:00:00"      # sync time stamped on snapshot points
NOW = "2026-03-10 00:00:00"        # time given to live messages without a usable time
CUTOFF = "2026-02-25 00:00:00"     # first hour answered by the live layer


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "shop_events")


def _timed(spark, tables_dir) -> DataFrame:
    return ev.timed_events(_raw(spark, tables_dir))


def _measures(spark, tables_dir) -> DataFrame:
    return m.event_measures(_timed(spark, tables_dir))


def _parsed_log(spark, tables_dir, with_items: bool = True) -> DataFrame:
    use_utc(spark)
    return parse_log(read_table(spark, tables_dir, "event_log"), with_items=with_items)


def _live_timed(spark, tables_dir) -> DataFrame:
    return ev.timed_events(_parsed_log(spark, tables_dir))


def _points(spark, tables_dir) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "series_points")


# ---- events -------------------------------------------------------------------------

def timed_events(spark, tables_dir):
    return _timed(spark, tables_dir)


def order_lines(spark, tables_dir):
    return ev.order_lines(_timed(spark, tables_dir))


def live_events(spark, tables_dir, now=NOW):
    return ev.live_events(_parsed_log(spark, tables_dir, with_items=False), now)


def dedup_events(spark, tables_dir):
    """The lake's events without resent copies, for metrics that count each event once."""
    return ev.dedup_events(_raw(spark, tables_dir))


def rejected_messages(spark, tables_dir):
    """Log messages that no batch metric counts, with the reason."""
    use_utc(spark)
    return event_log.rejected_messages(read_table(spark, tables_dir, "event_log"))


def product_funnel(spark, tables_dir):
    """Each product from view to cart to purchase."""
    return journeys.product_funnel(_timed(spark, tables_dir))


def user_sessions(spark, tables_dir, gap: str = "30 minutes"):
    """Visits of each user, with those that filled a cart and bought nothing."""
    return journeys.user_sessions(_timed(spark, tables_dir), gap)


# ---- the thirteen metrics -------------------------------------------------------------

def events_by_type(spark, tables_dir, ordered: bool = True):
    return m.events_by_type(_measures(spark, tables_dir), ordered)


def events_per_day(spark, tables_dir):
    return m.events_per_day(_measures(spark, tables_dir))


def events_per_hour(spark, tables_dir):
    return m.events_per_hour(_measures(spark, tables_dir))


def top_viewed_products(spark, tables_dir, n: int = m.TOP_N):
    return m.top_viewed_products(_measures(spark, tables_dir), n)


def top_viewed_per_hour(spark, tables_dir, ordered: bool = True):
    return m.top_viewed_per_hour(_measures(spark, tables_dir), ordered)


def top_products_by_qty(spark, tables_dir, n: int = m.TOP_N):
    return m.top_products_by_qty(ev.order_lines(_timed(spark, tables_dir)), n)


def revenue_per_day(spark, tables_dir):
    return m.revenue_per_day(_measures(spark, tables_dir))


def revenue_per_hour(spark, tables_dir):
    return m.revenue_per_hour(_measures(spark, tables_dir))


def aov(spark, tables_dir):
    return m.aov(_measures(spark, tables_dir))


def avg_items_per_order(spark, tables_dir):
    return m.avg_items_per_order(_measures(spark, tables_dir))


def top_users(spark, tables_dir, n: int = m.TOP_N):
    return m.top_users(_measures(spark, tables_dir), n)


def funnel_counts(spark, tables_dir):
    return m.funnel_counts(_measures(spark, tables_dir))


def funnel_users(spark, tables_dir):
    """Distinct users reaching each funnel stage over the whole lake."""
    return m.funnel_users(_timed(spark, tables_dir))


def funnel_ratios(spark, tables_dir):
    return m.funnel_ratios(_measures(spark, tables_dir))


METRICS = {
    "events_by_type": events_by_type,
    "events_per_day": events_per_day,
    "events_per_hour": events_per_hour,
    "top_viewed_products": top_viewed_products,
    "top_viewed_per_hour": top_viewed_per_hour,
    "top_products_by_qty": top_products_by_qty,
    "revenue_per_day": revenue_per_day,
    "revenue_per_hour": revenue_per_hour,
    "aov": aov,
    "avg_items_per_order": avg_items_per_order,
    "top_users": top_users,
    "funnel_counts": funnel_counts,
    "funnel_ratios": funnel_ratios,
}


# ---- metrics as points ----------------------------------------------------------------

# Metrics whose rows are shown in order; points need no order.
SHOWN_IN_ORDER = {"events_by_type", "top_viewed_per_hour"}


def _metric_points(name: str, spark, tables_dir, as_of):
    job = METRICS[name]
    table = job(spark, tables_dir, ordered=False) if name in SHOWN_IN_ORDER else job(spark, tables_dir)
    return pt.metric_points(table, pt.POINT_SPECS[name], as_of)


def points_revenue_per_day(spark, tables_dir, as_of=AS_OF):
    return _metric_points("revenue_per_day", spark, tables_dir, as_of)


def points_revenue_per_hour(spark, tables_dir, as_of=AS_OF):
    return _metric_points("revenue_per_hour", spark, tables_dir, as_of)


def points_events_per_day(spark, tables_dir, as_of=AS_OF):
    return _metric_points("events_per_day", spark, tables_dir, as_of)


def points_events_per_hour(spark, tables_dir, as_of=AS_OF):
    return _metric_points("events_per_hour", spark, tables_dir, as_of)


def points_top_viewed_per_hour(spark, tables_dir, as_of=AS_OF):
    return _metric_points("top_viewed_per_hour", spark, tables_dir, as_of)


def points_events_by_type(spark, tables_dir, as_of=AS_OF):
    return _metric_points("events_by_type", spark, tables_dir, as_of)


def points_top_viewed_products(spark, tables_dir, as_of=AS_OF):
    return _metric_points("top_viewed_products", spark, tables_dir, as_of)


def points_top_products_by_qty(spark, tables_dir, as_of=AS_OF):
    return _metric_points("top_products_by_qty", spark, tables_dir, as_of)


def points_aov(spark, tables_dir, as_of=AS_OF):
    return _metric_points("aov", spark, tables_dir, as_of)


def points_avg_items_per_order(spark, tables_dir, as_of=AS_OF):
    return _metric_points("avg_items_per_order", spark, tables_dir, as_of)


def points_top_users(spark, tables_dir, as_of=AS_OF):
    return _metric_points("top_users", spark, tables_dir, as_of)


def points_funnel_counts(spark, tables_dir, as_of=AS_OF):
    return _metric_points("funnel_counts", spark, tables_dir, as_of)


def points_funnel_ratios(spark, tables_dir, as_of=AS_OF):
    return _metric_points("funnel_ratios", spark, tables_dir, as_of)


def points_sales(spark, tables_dir, now=NOW):
    return pt.sales_points(live_events(spark, tables_dir, now))


def upsert_points(spark, tables_dir):
    return pt.upsert_points(_points(spark, tables_dir))


# ---- the point store's time-range queries ---------------------------------------------

def select_series_range(
    spark, tables_dir, layer="batch", measurement="revenue_per_hour", field="revenue",
    start=None, stop=None,
):
    s = vw.select_series(_points(spark, tables_dir), layer, measurement, field, start, stop)
    return s.select(*pt.POINT_COLUMNS)


def batch_revenue_hourly(spark, tables_dir, start=None, stop=None):
    return vw.batch_revenue_hourly(_points(spark, tables_dir), start, stop)


def live_revenue_hourly(spark, tables_dir, start=None, stop=None):
    return vw.live_revenue_hourly(_points(spark, tables_dir), start, stop)


def batch_revenue_daily(spark, tables_dir, start=None, stop=None):
    return vw.batch_revenue_daily(_points(spark, tables_dir), start, stop)


def batch_events_hourly(spark, tables_dir, start=None, stop=None):
    return vw.batch_events_hourly(_points(spark, tables_dir), start, stop)


def live_events_hourly(spark, tables_dir, start=None, stop=None):
    return vw.live_events_hourly(_points(spark, tables_dir), start, stop)


def latest_events_by_type(spark, tables_dir, start=None, stop=None):
    return vw.latest_events_by_type(_points(spark, tables_dir), start, stop)


def live_events_by_type(spark, tables_dir, start=None, stop=None):
    return vw.live_events_by_type(_points(spark, tables_dir), start, stop)


def live_total_by_product(spark, tables_dir, start=None, stop=None):
    return vw.live_total_by_product(_points(spark, tables_dir), start, stop)


def latest_products_by_qty(spark, tables_dir, start=None, stop=None):
    return vw.latest_products_by_qty(_points(spark, tables_dir), start, stop)


def latest_funnel_counts(spark, tables_dir, start=None, stop=None):
    return vw.latest_funnel_counts(_points(spark, tables_dir), start, stop)


def latest_funnel_ratios(spark, tables_dir, start=None, stop=None):
    return vw.latest_funnel_ratios(_points(spark, tables_dir), start, stop)


def latest_aov(spark, tables_dir, start=None, stop=None):
    return vw.latest_aov(_points(spark, tables_dir), start, stop)


def live_mean_total(spark, tables_dir, start=None, stop=None):
    return vw.live_mean_total(_points(spark, tables_dir), start, stop)


def latest_top_users(spark, tables_dir, start=None, stop=None):
    return vw.latest_top_users(_points(spark, tables_dir), start, stop)


def live_count_by_user(spark, tables_dir, start=None, stop=None, n: int = 20):
    return vw.live_count_by_user(_points(spark, tables_dir), start, stop, n)


def live_aggregates_by_window_end(spark, tables_dir, every: str = "1 hour", start=None, stop=None):
    """Live events and revenue per sales series and window of any length."""
    return vw.live_aggregates(_points(spark, tables_dir), every, start, stop)


def compare_layers_hourly(spark, tables_dir, start=None, stop=None):
    """Batch and live figures of each hour side by side, to find gaps and differences."""
    return vw.compare_layers_hourly(_points(spark, tables_dir), start, stop)


def latest_snapshot(spark, tables_dir, measurement="top_users"):
    return vw.latest_snapshot(_points(spark, tables_dir), measurement).select(*pt.POINT_COLUMNS)


# ---- layers merged, and live rankings ---------------------------------------------------

def unified_revenue_hourly(spark, tables_dir, cutoff=CUTOFF):
    return un.unified_revenue_hourly(_timed(spark, tables_dir), _live_timed(spark, tables_dir), cutoff)


def unified_revenue_daily(spark, tables_dir, cutoff_day=CUTOFF):
    """Daily revenue and orders, batch before the cutoff day and live from it on."""
    return un.unified_revenue_daily(_timed(spark, tables_dir), _live_timed(spark, tables_dir), cutoff_day)


def unified_events_hourly(spark, tables_dir, cutoff=CUTOFF):
    return un.unified_events_hourly(_timed(spark, tables_dir), _live_timed(spark, tables_dir), cutoff)


def unified_events_by_type(spark, tables_dir, cutoff=CUTOFF):
    return un.unified_events_by_type(_timed(spark, tables_dir), _live_timed(spark, tables_dir), cutoff)


def top_products_by_revenue(spark, tables_dir, start=None, stop=None, n: int = 10):
    return un.top_products_by_revenue(_live_timed(spark, tables_dir), start, stop, n)


def live_top_users(spark, tables_dir, start=None, stop=None, n: int = 20):
    return un.live_top_users(_live_timed(spark, tables_dir), start, stop, n)


def live_funnel_counts(spark, tables_dir, start=None, stop=None):
    """Funnel stage counts over live log events with a usable time in the range."""
    return un.live_funnel_counts(_live_timed(spark, tables_dir), start, stop)


def live_aov(spark, tables_dir, start=None, stop=None):
    return un.live_aov(_live_timed(spark, tables_dir), start, stop)


def top_k_viewed_per_hour(spark, tables_dir, k: int = 5):
    return un.top_k_viewed_per_hour(_measures(spark, tables_dir), k)


# ---- streams over the log, run to the end of what it holds ---------------------------------

def _log_stream(spark, tables_dir, **options):
    use_utc(spark)
    return stream_table(spark, tables_dir, "event_log", **options)


def _await(query):
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def ingest_log_to_lake(spark, tables_dir):
    """Stream the whole log into a new raw lake and return the lake's raw columns."""
    work = work_dir(spark, "ingest_log_to_lake")
    ingest_available(_log_stream(spark, tables_dir), f"{work}/lake", f"{work}/checkpoint")
    return lake_events(scan_raw_lake(spark, f"{work}/lake"))


def parse_log_preview(spark, tables_dir):
    """Show every parsed event per micro-batch, printed by the executors to standard error.

    Returns the rows that were shown. They aren't stored, so they are parsed again from the
    log; if their digest differs from that of the printed rows, the job fails.
    """
    work, shown = work_dir(spark, "parse_log_preview"), {}
    stream = _log_stream(spark, tables_dir)
    _await(start_preview(stream, f"{work}/checkpoint", trigger={"availableNow": True}, shown=shown))
    events = _parsed_log(spark, tables_dir)
    printed = tuple(map(sum, zip((0, 0), *shown.values())))
    if printed != digest(events):
        raise RuntimeError(f"the preview showed {printed[0]} rows, and not those that the log holds")
    return events


def live_points_stream(spark, tables_dir, now=NOW):
    """Stream the log into the speed layer of a new point store; return the stored points."""
    work = work_dir(spark, "live_points_stream")
    store = f"{work}/points"
    _await(start_live_points(_log_stream(spark, tables_dir), store, f"{work}/checkpoint", now,
                             {"availableNow": True}))
    return scan_points(spark, store, "speed")


def _totals_stream(spark, tables_dir, name: str, totals: agg.Totals):
    work = work_dir(spark, name)
    _await(agg.start_totals(_log_stream(spark, tables_dir), totals, f"{work}/result", f"{work}/checkpoint", {"availableNow": True}))
    return agg.read_totals(spark, totals, f"{work}/result")


def stream_hourly(spark, tables_dir):
    """Live messages and revenue of each hour."""
    return _totals_stream(spark, tables_dir, "stream_hourly", agg.HOURLY_TOTALS)


def stream_late_events(spark, tables_dir):
    """Live messages of each hour, however late they come."""
    return _totals_stream(spark, tables_dir, "stream_late_events", agg.HOURLY_COUNTS)


def stream_hourly_watermarked(spark, tables_dir, delay: str = "1 hour"):
    """Live messages of each hour, without those that come more than ``delay`` late."""
    work = work_dir(spark, "stream_hourly_watermarked")
    stream = _log_stream(spark, tables_dir)
    _await(agg.start_hourly_counts_in_time(stream, f"{work}/result", f"{work}/checkpoint", delay, {"availableNow": True}))
    return agg.read_hourly_counts_in_time(spark, f"{work}/result")


def stream_running_totals_by_type(spark, tables_dir):
    """Live messages and sales of each event type."""
    return _totals_stream(spark, tables_dir, "stream_running_totals_by_type", agg.TOTALS_BY_TYPE)


def stream_running_totals_by_product(spark, tables_dir):
    """Live messages and sales of each product tag."""
    return _totals_stream(spark, tables_dir, "stream_running_totals_by_product", agg.TOTALS_BY_PRODUCT)


def stream_running_totals_by_user(spark, tables_dir):
    """Live messages of each user."""
    return _totals_stream(spark, tables_dir, "stream_running_totals_by_user", agg.TOTALS_BY_USER)


# ---- writing jobs: the lake's metric set, the serving sync, the log and exports ------------

def refresh_batch_metrics(spark, tables_dir, root: str | None = None, since_day: str | None = None):
    """Recompute and publish the thirteen metric tables; returns ``(metric, rows)``.

    With ``since_day`` and an existing ``root``, only days from it on are
    recomputed from the lake.
    """
    root = root or work_dir(spark, "metrics")
    return refresh_metrics(spark, _raw(spark, tables_dir), root, since_day=since_day)


def sync_serving_layer(spark, tables_dir, as_of=None, write_seq: int | None = None,
                       metric_root: str | None = None, store: str | None = None, since=None):
    """Publish the metrics as batch-layer points; returns the status rows.

    Without ``metric_root`` the metrics are first refreshed into a new folder.
    ``since`` limits the time-series metrics to points from that time on.
    ``as_of`` defaults to the current time and ``write_seq`` to its microseconds, so
    that a later sync of the same store replaces an earlier one.
    """
    now = datetime.now(timezone.utc)
    as_of = now if as_of is None else as_of
    write_seq = int(now.timestamp() * 1_000_000) if write_seq is None else write_seq
    work = work_dir(spark, "sync_serving_layer")
    if metric_root is None:
        metric_root = f"{work}/metrics"
        refresh_metrics(spark, _raw(spark, tables_dir), metric_root)
    store = store or f"{work}/points"
    return sync_serving(spark, metric_root, store, as_of, write_seq, since=since)


def run_batch_layer(spark, tables_dir, as_of=AS_OF, write_seq: int = 1):
    """Run the whole batch layer once: log to lake, lake to metrics, metrics to stored points.

    Each run has folders of its own. A metric that is empty or fails doesn't stop the
    others; the log says how many points each gave. Returns the stored points.
    """
    work = work_dir(spark, "run_batch_layer")
    ingest_available(_log_stream(spark, tables_dir), f"{work}/lake", f"{work}/checkpoint")
    refresh_metrics(spark, scan_raw_lake(spark, f"{work}/lake"), f"{work}/metrics")
    for metric in sync_serving(spark, f"{work}/metrics", f"{work}/points", as_of, write_seq).collect():
        log.info("%s: %s, %d points", metric.metric, metric.status, metric.points)
    return scan_points(spark, f"{work}/points", "batch")


def publish_events(spark, tables_dir, target: str | None = None):
    """Append every raw lake event to a JSON-lines log folder; returns the written values."""
    target = target or f"{work_dir(spark, 'publish_events')}/log"
    publish(_raw(spark, tables_dir), target)
    return spark.read.text(target)


def export_line_protocol(spark, tables_dir, precision: str = "ns"):
    return line_protocol(_points(spark, tables_dir), precision)


def dashboard_refresh(spark, tables_dir, start=None, stop=None):
    return dashboard(_points(spark, tables_dir), start, stop)
