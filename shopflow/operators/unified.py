"""Queries that merge the layers or rank live events.

The batch layer answers for hours before an hour-aligned ``cutoff``; the live
log answers from the cutoff on, so no hour is counted twice. Live inputs here
are parsed log messages with a usable time (as the batch layer reads them),
not points, because points lack ``items`` and ``user_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.time import in_range, time_lit, whole_units
from shopflow.functions.values import cents, exact_sum_double
from shopflow.operators.events import events_of_type
from shopflow.operators.metrics import event_measures, funnel_counts, view_counts_per_hour
from shopflow.schema import PURCHASE


def _hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour_start", F.date_trunc("hour", "ts"))


def _split(batch: DataFrame, live: DataFrame, cutoff, unit: str | None = None):
    """Batch rows before the cutoff, live rows from it on.

    The cutoff must start a whole ``unit``, or both layers would answer for the same one.
    The batch side also bounds ``day``, which lets a day-partitioned lake skip
    every partition after the cutoff's day.
    """
    cut = time_lit(cutoff) if unit is None else whole_units(cutoff, unit)
    before = batch.where((F.col("ts") < cut) & (F.col("day") <= F.date_format(cut, "yyyy-MM-dd")))
    return _hour(before), _hour(live.where(F.col("ts") >= cut))


def unified_revenue_hourly(batch: DataFrame, live: DataFrame, cutoff) -> DataFrame:
    """Hourly purchase revenue: batch hours before the cutoff, live hours from it on."""
    b, s = _split(events_of_type(batch, PURCHASE), events_of_type(live, PURCHASE), cutoff, "hour")

    def per_hour(df, layer):
        return df.groupBy(F.col("hour_start").alias("hour")).agg(
            exact_sum_double("total").alias("revenue")
        ).withColumn("layer", F.lit(layer))

    return per_hour(b, "batch").unionByName(per_hour(s, "speed"))


def unified_revenue_daily(batch: DataFrame, live: DataFrame, cutoff_day) -> DataFrame:
    """Daily purchase revenue and orders: batch days before ``cutoff_day``, live days from it on."""
    b, s = _split(events_of_type(batch, PURCHASE), events_of_type(live, PURCHASE), cutoff_day, "day")

    def per_day(df, layer):
        return df.groupBy(F.date_trunc("day", "ts").alias("day")).agg(
            exact_sum_double("total").alias("revenue"), F.count(F.lit(1)).alias("num_orders")
        ).withColumn("layer", F.lit(layer))

    return per_day(b, "batch").unionByName(per_day(s, "speed"))


def unified_events_hourly(batch: DataFrame, live: DataFrame, cutoff) -> DataFrame:
    """Hourly event counts: batch hours before the cutoff, live hours from it on."""
    b, s = _split(batch, live, cutoff, "hour")

    def per_hour(df, layer):
        return df.groupBy(F.col("hour_start").alias("hour")).agg(
            F.count(F.lit(1)).alias("events")
        ).withColumn("layer", F.lit(layer))

    return per_hour(b, "batch").unionByName(per_hour(s, "speed"))


def unified_events_by_type(batch: DataFrame, live: DataFrame, cutoff) -> DataFrame:
    """Per type: batch events before the cutoff plus live events from it on.

    Each side is counted per type before the union, so only a handful of rows
    per task reach the final shuffle.
    """
    b, s = _split(batch, live, cutoff)
    per_type = [
        df.groupBy("event_type").agg(F.count(F.lit(1)).alias("total")) for df in (b, s)
    ]
    return (
        per_type[0].unionByName(per_type[1])
        .groupBy("event_type")
        .agg(F.sum("total").cast("bigint").alias("total"))
    )


def allocated_lines(orders: DataFrame) -> DataFrame:
    """Split each order's total over its lines by quantity, in whole cents.

    With ``c`` the running quantity up to and including a line (NULL counts 0),
    ``q`` the line's quantity, ``T`` the order's quantity and ``C`` its total in
    cents, a line gets ``C*c div T - C*(c-q) div T`` cents, so the shares
    of an order add up to its total exactly. The running sums are computed
    inside each row's array, so no shuffle is needed to keep an order together.
    Orders with no total, no lines or ``T = 0`` give nothing.
    """
    q = "coalesce(x.quantity, 0)"
    with_runs = orders.where(F.col("total").isNotNull()).select(
        cents("total").alias("c_total"),
        F.expr(
            "transform(items, (x, i) -> named_struct("
            "'product_id', x.product_id, "
            f"'q', cast({q} AS BIGINT), "
            f"'c', aggregate(slice(items, 1, i + 1), 0L, (acc, y) -> acc + coalesce(y.quantity, 0))))"
        ).alias("lines"),
    ).withColumn("t_qty", F.expr("aggregate(lines, 0L, (acc, l) -> acc + l.q)"))
    lines = with_runs.where(F.col("t_qty") != 0).select("c_total", "t_qty", F.inline("lines"))

    def part(quantity: str) -> str:     # the product can exceed a long
        return f"(cast(c_total AS DECIMAL(19,0)) * cast({quantity} AS DECIMAL(19,0))) div cast(t_qty AS DECIMAL(19,0))"

    share = F.expr(f"{part('c')} - {part('c - q')}")
    return lines.select("product_id", share.cast("bigint").alias("cents"))


def top_products_by_revenue(live: DataFrame, start=None, stop=None, n: int = 10) -> DataFrame:
    """Products ranked by allocated purchase revenue in a time range."""
    orders = events_of_type(live, PURCHASE).where(in_range("ts", start, stop))
    return (
        allocated_lines(orders)
        .groupBy("product_id")
        .agg((F.sum(F.col("cents").cast("decimal(28,0)")) / 100).cast("double").alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc_nulls_last("product_id"))
        .limit(n)
    )


def live_top_users(live: DataFrame, start=None, stop=None, n: int = 20) -> DataFrame:
    """The most active users in a time range, counting events of every type."""
    return (
        live.where(in_range("ts", start, stop))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.desc("events"), F.asc_nulls_last("user_id"))
        .limit(n)
    )


def live_aov(live: DataFrame, start=None, stop=None) -> DataFrame:
    """Mean purchase total in a time range, over purchases only; always one row."""
    p = events_of_type(live, PURCHASE).where(in_range("ts", start, stop))
    return p.agg(
        F.try_divide(F.sum("total").cast("double"), F.count("total").cast("double")).alias(
            "avg_order_value"
        )
    )


def live_funnel_counts(live: DataFrame, start=None, stop=None) -> DataFrame:
    """Funnel stage counts (views, adds, buys) over live events in a time range; always three rows."""
    return funnel_counts(event_measures(live.where(in_range("ts", start, stop))))


def top_k_viewed_per_hour(measures: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most viewed products within each dated hour.

    Views are first counted per (hour, product), so each hour's ranking group
    holds at most one row per catalog product; the rank filter lets Spark
    keep only ``k`` rows per hour before the window's shuffle.
    """
    counts = view_counts_per_hour(measures)
    w = Window.partitionBy("hour").orderBy(F.desc("views"), F.asc_nulls_last("product_id"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
