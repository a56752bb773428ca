"""Event-level operators: timed events, order lines and live events.

These are the inputs of every metric. The batch path keeps only events with a
usable time; the live path keeps every message and fills defaults instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.time import day_label, event_time, hour_label, time_lit
from shopflow.schema import PURCHASE, RAW_COLUMNS


def with_event_time(events: DataFrame, name: str = "ts") -> DataFrame:
    """Add the parsed event time (NULL when the timestamp is not a usable time)."""
    return events.withColumn(name, event_time("timestamp"))


def time_buckets(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Label each row with its UTC ``day`` (yyyy-MM-dd) and ``hour`` (yyyy-MM-dd HH:00:00)."""
    return df.withColumn("day", day_label(ts)).withColumn("hour", hour_label(ts))


def valid_events(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Drop rows without a usable time: the only cleaning the batch layer does."""
    return df.where(F.col(ts).isNotNull())


def timed_events(raw: DataFrame) -> DataFrame:
    """Raw events with a usable time, plus ``ts``, ``day`` and ``hour``.

    Repeated rows stay; nothing else is filtered. A lake written by the
    streaming ingest already stores ``ts`` and the ``day`` partition under the
    same rules; they are reused, so filters on ``day`` prune whole partitions.
    """
    if {"ts", "day"} <= set(raw.columns):
        stored = valid_events(raw.select(*RAW_COLUMNS, "ts", "day"))
        return stored.withColumn("hour", hour_label("ts"))
    base = raw.select(*RAW_COLUMNS)
    return time_buckets(valid_events(with_event_time(base)))


def dedup_events(raw: DataFrame) -> DataFrame:
    """Keep one of each group of equal rows that carry an id.

    A resent event repeats its whole row. Rows that share only the id differ for a
    reason and stay, and so do rows without an id, which nothing shows to be copies.
    """
    rows = raw.select(*RAW_COLUMNS)
    return rows.where("id is not null").distinct().unionByName(rows.where("id is null"))


def events_of_type(df: DataFrame, *types: str) -> DataFrame:
    """Events whose type is exactly one of ``types`` (case and white space count)."""
    if len(types) == 1:
        return df.where(F.col("event_type") == types[0])
    return df.where(F.col("event_type").isin(*types))


def order_lines(timed: DataFrame) -> DataFrame:
    """One row per purchased line of each valid purchase, in list order.

    NULL or empty ``items`` give no row; a product repeated in an order gives
    repeated rows, and a repeated purchase row gives its lines again.
    """
    purchases = events_of_type(timed, PURCHASE)
    return purchases.select(
        F.col("id").alias("order_id"),
        "day",
        "hour",
        "user_id",
        F.col("total").cast("double").alias("order_total"),
        F.inline("items"),
    ).select("order_id", "day", "hour", "user_id", "order_total", "product_id", "quantity")


def live_events(parsed: DataFrame, now=None) -> DataFrame:
    """Flat live events with the speed layer's defaults.

    A NULL type becomes ``unknown``, a NULL product ``none``, NULL quantity and
    total ``0.0``, and a missing or unusable time becomes ``now`` (a time or a
    column; the current time when not given). ``id``, ``timestamp`` and
    ``user_id`` stay as parsed.
    """
    now_col = time_lit(now) if now is not None else F.current_timestamp()
    return parsed.select(
        "id",
        "timestamp",
        F.coalesce(F.col("event_type"), F.lit("unknown")).alias("event_type"),
        "user_id",
        F.coalesce(F.col("product_id").cast("string"), F.lit("none")).alias("product_id"),
        F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)).alias("quantity"),
        F.coalesce(F.col("total").cast("double"), F.lit(0.0)).alias("total"),
        F.coalesce(event_time("timestamp"), now_col).alias("event_time"),
    )
