"""Time-range queries over the point store: the dashboard panels.

Every query first keeps one layer, measurement and field within
``start <= time < stop`` and then resolves rewrites (highest ``write_seq``
wins). The filter only touches series keys and time, so it commutes with the
rewrite resolution; applying it first lets Parquet skip what the range and
the measurement exclude, and the resolution shuffles only what is left.
A bound given as None is open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.time import in_range, time_lit
from shopflow.operators.points import upsert_points

SPEED, BATCH = "speed", "batch"


def select_series(points: DataFrame, layer: str, measurement: str, field: str, start=None, stop=None) -> DataFrame:
    """Resolved points of one layer, measurement and field within the range."""
    kept = points.where(
        (F.col("layer") == layer)
        & (F.col("measurement") == measurement)
        & (F.col("field") == field)
        & in_range("time", start, stop)
    )
    return upsert_points(kept)


def label_layer(df: DataFrame, layer: str) -> DataFrame:
    return df.withColumn("layer", F.lit(layer))


def _hour_windows(df: DataFrame, stop, agg) -> DataFrame:
    """Per sales series and clock hour, stamped with the window end (clipped to ``stop``)."""
    end = F.col("w.end")
    if stop is not None:
        end = F.least(end, time_lit(stop))
    return (
        df.groupBy("event_type", "product_id", F.window("time", "1 hour").alias("w"))
        .agg(agg.alias("value"))
        .select("event_type", "product_id", end.alias("time"), "value")
    )


def batch_revenue_hourly(points, start=None, stop=None) -> DataFrame:
    s = select_series(points, BATCH, "revenue_per_hour", "revenue", start, stop)
    return label_layer(s.select("time", "value"), BATCH)


def live_revenue_hourly(points, start=None, stop=None) -> DataFrame:
    s = select_series(points, SPEED, "sales", "total", start, stop)
    return label_layer(_hour_windows(s, stop, F.sum("value")), SPEED)


def batch_revenue_daily(points, start=None, stop=None) -> DataFrame:
    s = select_series(points, BATCH, "revenue_per_day", "revenue", start, stop)
    return s.select("time", "value")


def batch_events_hourly(points, start=None, stop=None) -> DataFrame:
    s = select_series(points, BATCH, "events_per_hour", "event_count", start, stop)
    return s.select("time", "value")


def live_events_hourly(points, start=None, stop=None) -> DataFrame:
    s = select_series(points, SPEED, "sales", "quantity", start, stop)
    return _hour_windows(s, stop, F.count(F.lit(1)))


def live_aggregates(points: DataFrame, every: str = "1 hour", start=None, stop=None) -> DataFrame:
    """Live events and revenue per sales series and window of length ``every``.

    ``every`` is a whole number of minutes, hours or days; windows are counted from 1970
    and stamped with their end, or with ``stop`` if that comes first.
    """
    sales = upsert_points(points.where(
        (F.col("layer") == SPEED) & (F.col("measurement") == "sales")
        & F.col("field").isin("quantity", "total") & in_range("time", start, stop)
    ))
    end = F.col("w.end") if stop is None else F.least("w.end", time_lit(stop))
    return (
        sales.groupBy("event_type", "product_id", F.window("time", every).alias("w"))
        .agg(
            F.count_if(F.col("field") == "quantity").alias("events"),
            F.sum(F.when(F.col("field") == "total", F.col("value"))).alias("revenue"),
        )
        .select("event_type", "product_id", end.alias("time"), "events", "revenue")
    )


def compare_layers_hourly(points: DataFrame, start=None, stop=None) -> DataFrame:
    """Stored batch and live figures of each hour side by side; NULL where a layer has none."""

    def series(layer, measurement, field):
        return (F.col("layer") == layer) & (F.col("measurement") == measurement) & (F.col("field") == field)

    batch_events = series(BATCH, "events_per_hour", "event_count")
    batch_revenue = series(BATCH, "revenue_per_hour", "revenue")
    live_events = series(SPEED, "sales", "quantity")
    live_revenue = series(SPEED, "sales", "total")
    compared = batch_events | batch_revenue | live_events | live_revenue
    return (
        upsert_points(points.where(compared & in_range("time", start, stop)))
        .groupBy(F.date_trunc("hour", "time").alias("hour"))
        .agg(
            F.sum(F.when(batch_events, F.col("value"))).alias("batch_events"),
            F.sum(F.when(live_events, F.lit(1))).alias("live_events"),
            F.sum(F.when(batch_revenue, F.col("value"))).alias("batch_revenue"),
            F.sum(F.when(live_revenue, F.col("value"))).alias("live_revenue"),
        )
        .withColumn("events_diff", F.col("live_events") - F.col("batch_events"))
    )


def latest_by(points: DataFrame, *keys: str) -> DataFrame:
    """Per key, the greatest time and its value (the highest value if several share it).

    Two hash aggregations: the highest value per key and time, then the value
    at the greatest time, which is unique per key by then. A key with few
    values (three funnel stages) still spreads over many tasks in the first
    step, because times are many.
    """
    per_time = points.groupBy(*keys, "time").agg(F.max("value").alias("value"))
    return per_time.groupBy(*keys).agg(
        F.max("time").alias("time"), F.max_by("value", "time").alias("value")
    )


def _latest_per(points, measurement, field, tag, start, stop) -> DataFrame:
    """Per tag value, the point with the greatest time (stale members included)."""
    s = select_series(points, BATCH, measurement, field, start, stop)
    return latest_by(s, tag).select(tag, "time", "value")


def latest_events_by_type(points, start=None, stop=None) -> DataFrame:
    return _latest_per(points, "events_by_type", "total", "event_type", start, stop)


def live_events_by_type(points, start=None, stop=None) -> DataFrame:
    s = select_series(points, SPEED, "sales", "quantity", start, stop)
    return s.groupBy("event_type").agg(F.count(F.lit(1)).alias("value"))


def live_total_by_product(points, start=None, stop=None) -> DataFrame:
    s = select_series(points, SPEED, "sales", "total", start, stop)
    return s.groupBy("product_id").agg(F.sum("value").alias("value"))


def latest_products_by_qty(points, start=None, stop=None) -> DataFrame:
    return _latest_per(points, "top_products_by_qty", "total_qty", "product_id", start, stop)


def latest_funnel_counts(points, start=None, stop=None) -> DataFrame:
    return _latest_per(points, "funnel_counts", "count", "stage", start, stop)


def latest_funnel_ratios(points, start=None, stop=None) -> DataFrame:
    return _latest_per(points, "funnel_ratios", "value", "ratio", start, stop)


def latest_aov(points, start=None, stop=None) -> DataFrame:
    """The latest stored order value; no row when no point is in range."""
    s = select_series(points, BATCH, "aov", "avg_order_value", start, stop)
    return latest_by(s).where(F.col("time").isNotNull()).select("time", "value")


def live_mean_total(points, start=None, stop=None) -> DataFrame:
    s = select_series(points, SPEED, "sales", "total", start, stop)
    return s.groupBy("event_type", "product_id").agg(F.avg("value").alias("value"))


def latest_top_users(points, start=None, stop=None) -> DataFrame:
    latest = _latest_per(points, "top_users", "total_events", "user_id", start, stop)
    return latest.orderBy(F.desc("value"), F.asc_nulls_last("user_id"))


def live_count_by_user(points, start=None, stop=None, n: int = 20) -> DataFrame:
    """Speed points grouped by a user tag the speed layer never writes: one overall count."""
    s = select_series(points, SPEED, "sales", "quantity", start, stop)
    return (
        s.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("value"))
        .orderBy(F.desc("value"), F.asc_nulls_last("user_id"))
        .limit(n)
    )


def latest_snapshot(points: DataFrame, measurement: str, layer: str = BATCH) -> DataFrame:
    """Only the newest whole snapshot of one metric, without stale members.

    The newest time is a one-row aggregate, so the semi join broadcasts a side
    of exactly one row.
    """
    kept = upsert_points(
        points.where((F.col("layer") == layer) & (F.col("measurement") == measurement))
    )
    newest = kept.agg(F.max("time").alias("newest_time"))
    return kept.join(
        F.broadcast(newest), kept["time"] == newest["newest_time"], "left_semi"
    )


# The dashboard's fifteen panels, in their order on the page.
PANELS = {
    "batch_revenue_hourly": batch_revenue_hourly,
    "live_revenue_hourly": live_revenue_hourly,
    "batch_revenue_daily": batch_revenue_daily,
    "batch_events_hourly": batch_events_hourly,
    "live_events_hourly": live_events_hourly,
    "latest_events_by_type": latest_events_by_type,
    "live_events_by_type": live_events_by_type,
    "live_total_by_product": live_total_by_product,
    "latest_products_by_qty": latest_products_by_qty,
    "latest_funnel_counts": latest_funnel_counts,
    "latest_funnel_ratios": latest_funnel_ratios,
    "latest_aov": latest_aov,
    "live_mean_total": live_mean_total,
    "latest_top_users": latest_top_users,
    "live_count_by_user": live_count_by_user,
}
