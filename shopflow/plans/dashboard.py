"""Answer all fifteen dashboard panels over both layers for one time range.

The panels are stacked into one long table, ``panel`` naming the query and the
remaining columns holding that panel's tags, time, value and layer (NULL where a panel
has no such column). Each layer is read and its rewrites resolved once:

* a stored batch point belongs to one panel, which shows either every time or the
  newest point per tag;
* live points are first counted and summed per hour and series. These few rows then go
  to each live panel that shows them, and a second aggregation finishes the panels.

Each panel equals its own query in :mod:`shopflow.operators.views`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.time import in_range, time_lit
from shopflow.operators.points import upsert_points
from shopflow.operators.views import BATCH, SPEED

COLUMNS = {
    "event_type": "string", "product_id": "string", "user_id": "string", "stage": "string",
    "ratio": "string", "time": "timestamp", "value": "double", "layer": "string",
}
TAGS = ["event_type", "product_id", "user_id", "stage", "ratio"]

# Panel: measurement, field and the tag it shows the newest point of.
NEWEST = {
    "latest_events_by_type": ("events_by_type", "total", "event_type"),
    "latest_products_by_qty": ("top_products_by_qty", "total_qty", "product_id"),
    "latest_funnel_counts": ("funnel_counts", "count", "stage"),
    "latest_funnel_ratios": ("funnel_ratios", "value", "ratio"),
    "latest_aov": ("aov", "avg_order_value", None),
    "latest_top_users": ("top_users", "total_events", "user_id"),
}
# Panel: measurement and field of which it shows every point.
EVERY = {
    "batch_revenue_hourly": ("revenue_per_hour", "revenue"),
    "batch_revenue_daily": ("revenue_per_day", "revenue"),
    "batch_events_hourly": ("events_per_hour", "event_count"),
}
# Panel: field, the tags it groups by, whether it shows hours, and its value.
LIVE = {
    "live_revenue_hourly": ("total", ["event_type", "product_id"], True, "sum"),
    "live_events_hourly": ("quantity", ["event_type", "product_id"], True, "count"),
    "live_events_by_type": ("quantity", ["event_type"], False, "count"),
    "live_total_by_product": ("total", ["product_id"], False, "sum"),
    "live_mean_total": ("total", ["event_type", "product_id"], False, "mean"),
    "live_count_by_user": ("quantity", ["user_id"], False, "count"),
}
# Only the hourly revenue panels name their layer.
NAMES_LAYER = ["batch_revenue_hourly", "live_revenue_hourly"]
# The user panel shows this many users.
TOP_USERS = 20


def _layer(layer: str) -> Column:
    return F.when(F.col("panel").isin(*NAMES_LAYER), F.lit(layer)).alias("layer")


def _only(tag: str, shown: list[str]) -> Column:
    return (F.col(tag) if tag in shown else F.lit(None).cast("string")).alias(tag)


def batch_panels(points: DataFrame) -> DataFrame:
    """The nine panels of stored metrics, from points in range."""
    panel = F.lit(None).cast("string")
    for name, (measurement, field, *_) in (NEWEST | EVERY).items():
        panel = F.when((F.col("measurement") == measurement) & (F.col("field") == field), name).otherwise(panel)
    wanted = points.where((F.col("layer") == BATCH) & F.col("measurement").isin(
        *(measurement for measurement, *_ in (NEWEST | EVERY).values())
    ))
    resolved = upsert_points(wanted.where(panel.isNotNull())).withColumn("panel", panel)
    # Points of a panel that shows every time are told apart by their series and time.
    every = F.col("panel").isin(*EVERY)
    tags = []
    for tag in TAGS:
        shown = [name for name, (_, _, of) in NEWEST.items() if of == tag]
        tags.append(F.when(F.col("panel").isin(*shown), F.col(tag)).alias(tag))
    series = F.when(every, F.struct(*TAGS, "time")).alias("point")
    newest = resolved.groupBy("panel", *tags, series).agg(F.max(F.struct("time", "value")).alias("newest"))
    return newest.select("panel", *TAGS, "newest.time", "newest.value", _layer(BATCH))


def live_panels(points: DataFrame, stop=None) -> DataFrame:
    """The six panels of live sales, from points in range."""
    sales = points.where(
        (F.col("layer") == SPEED) & (F.col("measurement") == "sales") & F.col("field").isin("quantity", "total")
    )
    hours = upsert_points(sales).groupBy(
        "field", "event_type", "product_id", "user_id", F.date_trunc("hour", "time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))

    def shown(field: str) -> Column:
        return F.array(*(
            F.struct(F.lit(name).alias("panel"), *(_only(tag, tags) for tag in TAGS),
                     (F.col("hour") if hourly else F.lit(None).cast("timestamp")).alias("hour"), "n", "total")
            for name, (of, tags, hourly, _) in LIVE.items() if of == field
        ))

    rows = hours.select(F.inline(F.when(F.col("field") == "total", shown("total")).otherwise(shown("quantity"))))
    sums = rows.groupBy("panel", *TAGS, "hour").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    # Apart from the user, these keys are unique in every panel: only users are ranked and cut.
    most = Window.partitionBy("panel", "event_type", "product_id", "hour").orderBy(F.desc("n"), F.asc_nulls_last("user_id"))
    sums = sums.withColumn("place", F.row_number().over(most)).where(F.col("place") <= TOP_USERS)
    value = F.when(F.col("panel").isin(*_valued("count")), F.col("n").cast("double")).when(
        F.col("panel").isin(*_valued("mean")), F.col("total") / F.col("n")
    ).otherwise(F.col("total"))
    end = F.col("hour") + F.expr("INTERVAL 1 HOUR")
    if stop is not None:
        end = F.when(F.col("hour").isNotNull(), F.least(end, time_lit(stop)))
    return sums.select("panel", *TAGS, end.alias("time"), value.alias("value"), _layer(SPEED))


def _valued(kind: str) -> list[str]:
    return [name for name, (*_, value) in LIVE.items() if value == kind]


def dashboard(points: DataFrame, start=None, stop=None) -> DataFrame:
    """``(panel, event_type, product_id, user_id, stage, ratio, time, value, layer)``."""
    kept = points.where(in_range("time", start, stop))
    return batch_panels(kept).unionByName(live_panels(kept, stop)).select("panel", *COLUMNS)
