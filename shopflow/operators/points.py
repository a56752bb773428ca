"""Metric tables and live events as time-series points, and rewrite resolution.

A point is a series (layer, measurement, field and five string tags) at a
time, with a double value and an ``is_int`` flag for export. Each metric has a
small spec: its tags, its fields and how its time is stamped. Time-series
metrics are stamped with their day or hour start; snapshot metrics with the
sync time ``as_of``, truncated to whole seconds.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.time import day_start, hour_start, time_lit
from shopflow.functions.values import id_tag
from shopflow.schema import POINT_COLUMNS, SERIES


@dataclass(frozen=True)
class Field:
    column: str      # metric column holding the value
    name: str        # field name of the point
    is_int: bool     # exported as an integer


@dataclass(frozen=True)
class PointSpec:
    measurement: str
    fields: tuple[Field, ...]
    time: str                                   # "day", "hour" or "as_of"
    tags: dict[str, str] = dc_field(default_factory=dict)   # tag -> "id", "type" or "text"


# How each batch metric becomes points.
POINT_SPECS: dict[str, PointSpec] = {
    "revenue_per_day": PointSpec(
        "revenue_per_day",
        (Field("revenue_dia", "revenue", False), Field("num_orders", "num_orders", True)),
        "day",
    ),
    "revenue_per_hour": PointSpec(
        "revenue_per_hour",
        (Field("revenue_hora", "revenue", False), Field("num_orders", "num_orders", True)),
        "hour",
    ),
    "events_per_day": PointSpec(
        "events_per_day", (Field("eventos_por_dia", "event_count", True),), "day"
    ),
    "events_per_hour": PointSpec(
        "events_per_hour", (Field("eventos_por_hora", "event_count", True),), "hour"
    ),
    "top_viewed_per_hour": PointSpec(
        "top_viewed_per_hour", (Field("views", "views", True),), "hour", {"product_id": "id"}
    ),
    "events_by_type": PointSpec(
        "events_by_type", (Field("total_eventos", "total", True),), "as_of", {"event_type": "type"}
    ),
    "top_viewed_products": PointSpec(
        "top_viewed_products", (Field("views", "views", True),), "as_of", {"product_id": "id"}
    ),
    "top_products_by_qty": PointSpec(
        "top_products_by_qty", (Field("total_qty", "total_qty", False),), "as_of", {"product_id": "id"}
    ),
    "aov": PointSpec("aov", (Field("avg_order_value", "avg_order_value", False),), "as_of"),
    "avg_items_per_order": PointSpec(
        "avg_items_per_order", (Field("avg_items_per_order", "avg_items", False),), "as_of"
    ),
    "top_users": PointSpec(
        "top_users", (Field("total_eventos", "total_events", True),), "as_of", {"user_id": "id"}
    ),
    "funnel_counts": PointSpec(
        "funnel_counts", (Field("count", "count", True),), "as_of", {"stage": "text"}
    ),
    "funnel_ratios": PointSpec(
        "funnel_ratios", (Field("value", "value", False),), "as_of", {"ratio": "text"}
    ),
}


def _tag(column: str, kind: str) -> Column:
    if kind == "id":
        return id_tag(column, "none")
    if kind == "type":
        return F.coalesce(F.col(column), F.lit("unknown"))
    return F.col(column)


def _stamp(spec: PointSpec, as_of) -> Column:
    if spec.time == "day":
        return day_start("day")
    if spec.time == "hour":
        return hour_start("hour")
    if as_of is None:
        raise ValueError(f"{spec.measurement} is a snapshot metric and needs as_of")
    return F.date_trunc("second", time_lit(as_of))


def metric_points(metric: DataFrame, spec: PointSpec, as_of=None) -> DataFrame:
    """Reshape one metric table into points (``measurement, field, <tags>, time, value, is_int``).

    One point per row and field; a NULL value gives no point.
    """
    tags = [_tag(t, kind).alias(t) for t, kind in spec.tags.items()]
    stack_args = ", ".join(
        f"'{f.name}', CAST(`{f.column}` AS DOUBLE), {str(f.is_int).lower()}" for f in spec.fields
    )
    wide = metric.select(
        F.lit(spec.measurement).alias("measurement"),
        *tags,
        _stamp(spec, as_of).alias("time"),
        *[F.col(f.column) for f in spec.fields],
    )
    long = wide.select(
        "measurement",
        *spec.tags.keys(),
        "time",
        F.expr(f"stack({len(spec.fields)}, {stack_args}) AS (field, value, is_int)"),
    )
    return long.where(F.col("value").isNotNull()).select(
        "measurement", "field", *spec.tags.keys(), "time", "value", "is_int"
    )


def as_stored(points: DataFrame, layer: str, write_seq) -> DataFrame:
    """Points with every point column: absent tags NULL, plus layer and write sequence."""
    seq = write_seq if isinstance(write_seq, Column) else F.lit(write_seq)
    cols = []
    for c in POINT_COLUMNS:
        if c == "layer":
            cols.append(F.lit(layer).alias("layer"))
        elif c == "write_seq":
            cols.append(seq.cast("bigint").alias("write_seq"))
        elif c in points.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    return points.select(*cols)


def sales_points(live: DataFrame) -> DataFrame:
    """Two speed-layer points per live event: ``quantity`` and ``total``.

    Measurement ``sales``, tags ``event_type`` and ``product_id`` (so every
    purchase carries product ``none``), time the event time to the microsecond.
    ``id`` and ``user_id`` are not kept.
    """
    return live.select(
        F.lit("sales").alias("measurement"),
        "event_type",
        "product_id",
        F.col("event_time").alias("time"),
        F.expr("stack(2, 'quantity', quantity, 'total', total) AS (field, value)"),
    ).select(
        "measurement", "field", "event_type", "product_id", "time", "value",
        F.lit(False).alias("is_int"),
    )


def upsert_points(points: DataFrame) -> DataFrame:
    """Resolve rewrites: per series and time, the highest ``write_seq`` wins, then the highest value.

    NULL tags equal each other. Applying it twice changes nothing.

    One aggregation keeps the greatest ``(write_seq, value, is_int)`` per series
    and time. It combines map-side before its single shuffle, so copies of one
    point (a replayed batch, or many unparseable messages stamped with the same
    time) reach the shuffle once per task. The struct buffer makes the
    aggregation sort-based; hash aggregation would need a second full shuffle.
    """
    keys = SERIES + ["time"]
    latest = F.max(F.struct("write_seq", "value", "is_int")).alias("w")
    return points.groupBy(*keys).agg(latest).select(*keys, "w.value", "w.is_int", "w.write_seq")
