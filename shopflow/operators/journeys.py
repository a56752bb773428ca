"""From view to purchase: per product, and per visit of a user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.values import exact_sum_double, safe_ratio
from shopflow.operators.events import events_of_type
from shopflow.schema import ADD, MODIFY, PURCHASE, VIEW


def _step(product: Column, views=0, adds=0, orders=0, units=0) -> Column:
    """What one event, or one purchase line, adds to a product's funnel."""
    counts = {"views": views, "adds": adds, "orders": orders, "units": units}
    return F.struct(
        product.alias("product_id"),
        *((c if isinstance(c, Column) else F.lit(c)).cast("bigint").alias(name) for name, c in counts.items()),
    )


def product_funnel(timed: DataFrame) -> DataFrame:
    """Views, cart changes, orders and units of each product, and orders per view.

    A purchase counts as one order of each product in its lines, however often the
    product is repeated there. Events and lines become counts within their row, so the
    lake is read once and popular products combine before the shuffle.
    """
    t = F.col("event_type")
    lines = F.coalesce("items", F.array().cast("array<struct<product_id:bigint,quantity:int>>"))
    products = F.transform(lines, lambda line: line.product_id)

    def bought(line: Column, i: Column) -> Column:
        first = F.array_position(products, line.product_id) == i + 1
        return _step(line.product_id, orders=first, units=F.coalesce(line.quantity, F.lit(0)))

    steps = F.when(t == PURCHASE, F.transform(lines, bought)).otherwise(
        F.array(_step(F.col("product_id"), views=t == VIEW, adds=t != VIEW))
    )
    return (
        events_of_type(timed, VIEW, ADD, MODIFY, PURCHASE)
        .select(F.inline(steps))
        .where("product_id is not null")
        .groupBy("product_id")
        .agg(*(F.sum(c).alias(c) for c in ("views", "adds", "orders", "units")))
        .withColumn("view_to_buy", safe_ratio(F.col("orders"), F.col("views"), 0.0))
    )


def user_sessions(timed: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Visits: a user's events with at most ``gap`` between one and the next.

    A visit with cart changes and no purchase is ``abandoned``. Each task first merges
    the visits among its own rows. So a user with a large share of all events reaches
    the shuffle as a few visits per task, whose number the time span bounds.
    """
    timed.sparkSession.conf.set("spark.sql.sessionWindow.merge.sessions.in.local.partition", "true")
    t = F.col("event_type")
    return (
        timed.where("user_id is not null")
        .groupBy("user_id", F.session_window("ts", gap))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(t.isin(ADD, MODIFY)).alias("adds"),
            F.count_if(t == PURCHASE).alias("orders"),
            exact_sum_double(F.when(t == PURCHASE, F.col("total"))).alias("revenue"),
        )
        .drop("session_window")
        .withColumn("abandoned", (F.col("adds") > 0) & (F.col("orders") == 0))
    )
