"""The thirteen batch metrics over timed events.

Every metric is a function of an *event-measure* frame: one row per group of
events with additive measures

``n``           number of events,
``total_sum``   exact sum of non-NULL purchase totals (decimal),
``total_n``     number of non-NULL totals,
``lines``       sum of ``items`` lengths over events whose ``items`` is not NULL,
``lines_n``     number of events whose ``items`` is not NULL,

keyed by any of ``day``, ``hour``, ``event_type``, ``product_id`` and
``user_id``. :func:`event_measures` turns timed events into such a frame with
one row per event; :func:`event_rollup` pre-aggregates it by hour, type and
product. Because the measures are additive, each metric gives the same result
on either frame. A single query reads the events once with one partial +
final aggregation; a refresh of all metrics aggregates the lake once into the
rollup, whose size is bounded by hours x types x products, and derives eleven
metrics from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.values import exact_sum_double, safe_ratio
from shopflow.operators.events import events_of_type
from shopflow.schema import ADD, MODIFY, PURCHASE, VIEW

ROLLUP_KEYS = ["day", "hour", "event_type", "product_id"]
MEASURES = ["n", "total_sum", "total_n", "lines", "lines_n"]

# Ranked metrics keep this many groups.
TOP_N = 20


def event_measures(timed: DataFrame) -> DataFrame:
    """One measure row per timed event."""
    return timed.select(
        "day",
        "hour",
        "event_type",
        "product_id",
        "user_id",
        F.lit(1).cast("bigint").alias("n"),
        F.col("total").alias("total_sum"),
        F.col("total").isNotNull().cast("bigint").alias("total_n"),
        F.array_size("items").cast("bigint").alias("lines"),
        F.col("items").isNotNull().cast("bigint").alias("lines_n"),
    )


def event_rollup(measures: DataFrame) -> DataFrame:
    """Measures pre-aggregated by day, hour, event type and product."""
    return measures.groupBy(*ROLLUP_KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES])


def _shown(df: DataFrame, ordered: bool, *order) -> DataFrame:
    """Sort for presentation; stored tables skip the sort, since scans keep no order."""
    return df.orderBy(*order) if ordered else df


def events_by_type(measures: DataFrame, ordered: bool = True) -> DataFrame:
    """Events per exact type (NULL is a group), largest first."""
    counts = measures.groupBy("event_type").agg(F.sum("n").alias("total_eventos"))
    return _shown(counts, ordered, F.desc("total_eventos"), F.asc_nulls_last("event_type"))


def events_per_day(measures: DataFrame, ordered: bool = False) -> DataFrame:
    """Events per UTC day; days without events have no row."""
    return _shown(measures.groupBy("day").agg(F.sum("n").alias("eventos_por_dia")), ordered, "day")


def events_per_hour(measures: DataFrame, ordered: bool = False) -> DataFrame:
    """Events per dated UTC hour (not hour of day)."""
    return _shown(measures.groupBy("hour").agg(F.sum("n").alias("eventos_por_hora")), ordered, "hour")


def top_viewed_products(measures: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` most viewed products; ties by product id, NULL last."""
    return (
        events_of_type(measures, VIEW)
        .groupBy("product_id")
        .agg(F.sum("n").alias("views"))
        .orderBy(F.desc("views"), F.asc_nulls_last("product_id"))
        .limit(n)
    )


def view_counts_per_hour(measures: DataFrame) -> DataFrame:
    """Views of every (hour, product) pair that has any (NULL product is a value)."""
    return (
        events_of_type(measures, VIEW)
        .groupBy("hour", "product_id")
        .agg(F.sum("n").alias("views"))
    )


def top_viewed_per_hour(measures: DataFrame, ordered: bool = True) -> DataFrame:
    """Views of every (hour, product) pair, with no limit, most viewed first."""
    return _shown(
        view_counts_per_hour(measures), ordered, F.desc("views"), "hour", F.asc_nulls_last("product_id")
    )


def top_products_by_qty(lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` products with most units in purchase lines (cart quantities do not count)."""
    return (
        lines.groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("total_qty"))
        .orderBy(F.desc_nulls_last("total_qty"), F.asc_nulls_last("product_id"))
        .limit(n)
    )


def _revenue(measures: DataFrame, key: str, name: str, ordered: bool) -> DataFrame:
    sums = (
        events_of_type(measures, PURCHASE)
        .groupBy(key)
        .agg(exact_sum_double("total_sum").alias(name), F.sum("n").alias("num_orders"))
    )
    return _shown(sums, ordered, key)


def revenue_per_day(measures: DataFrame, ordered: bool = False) -> DataFrame:
    """Exact purchase revenue and order count per UTC day."""
    return _revenue(measures, "day", "revenue_dia", ordered)


def revenue_per_hour(measures: DataFrame, ordered: bool = False) -> DataFrame:
    """Exact purchase revenue and order count per dated UTC hour."""
    return _revenue(measures, "hour", "revenue_hora", ordered)


def aov(measures: DataFrame) -> DataFrame:
    """Mean non-NULL purchase total; one NULL row when no purchase has a total."""
    return events_of_type(measures, PURCHASE).agg(
        safe_ratio(F.sum("total_sum"), F.sum("total_n")).alias("avg_order_value")
    )


def avg_items_per_order(measures: DataFrame) -> DataFrame:
    """Mean number of lines per purchase with a list (an empty list counts 0)."""
    return events_of_type(measures, PURCHASE).agg(
        safe_ratio(F.sum("lines"), F.sum("lines_n")).alias("avg_items_per_order")
    )


def top_users(measures: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` users with most events of any type; ties by user id, NULL last."""
    return (
        measures.groupBy("user_id")
        .agg(F.sum("n").alias("total_eventos"))
        .orderBy(F.desc("total_eventos"), F.asc_nulls_last("user_id"))
        .limit(n)
    )


def funnel_totals(measures: DataFrame) -> DataFrame:
    """One row: ``views``, ``adds`` (add or change cart) and ``buys`` event counts."""
    t = F.col("event_type")

    def stage(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    return measures.agg(
        stage(t == VIEW).alias("views"),
        stage(t.isin(ADD, MODIFY)).alias("adds"),
        stage(t == PURCHASE).alias("buys"),
    )


def funnel_counts(measures: DataFrame) -> DataFrame:
    """Always three rows: views, adds and buys."""
    return funnel_totals(measures).select(
        F.expr("stack(3, 'views', views, 'adds', adds, 'buys', buys) AS (stage, count)")
    )


def funnel_users(timed: DataFrame) -> DataFrame:
    """Always three rows: distinct users with at least one view, cart add/change and purchase.

    Unlike :func:`funnel_counts` this counts people, not events; a NULL user is
    not a user. One grouping by user notes the stages that each has reached.
    """
    t = F.col("event_type")
    reached = timed.where("user_id is not null").groupBy("user_id").agg(
        F.max(t == VIEW).alias("views"),
        F.max(t.isin(ADD, MODIFY)).alias("adds"),
        F.max(t == PURCHASE).alias("buys"),
    )
    totals = reached.agg(*(F.count_if(stage).alias(stage) for stage in ("views", "adds", "buys")))
    return totals.select(
        F.expr("stack(3, 'views', views, 'adds', adds, 'buys', buys) AS (stage, users)")
    )


def funnel_ratios(measures: DataFrame) -> DataFrame:
    """Always three rows of stage conversion ratios; 0.0 on a zero denominator."""
    t = funnel_totals(measures)
    return t.select(
        safe_ratio(F.col("adds"), F.col("views"), 0.0).alias("view_to_add"),
        safe_ratio(F.col("buys"), F.col("adds"), 0.0).alias("add_to_buy"),
        safe_ratio(F.col("buys"), F.col("views"), 0.0).alias("view_to_buy"),
    ).select(
        F.expr(
            "stack(3, 'view_to_add', view_to_add, 'add_to_buy', add_to_buy, "
            "'view_to_buy', view_to_buy) AS (ratio, value)"
        )
    )
