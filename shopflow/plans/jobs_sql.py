"""Independent SQL (DuckDB dialect) for the table-level jobs, used to test them.

Each constant is one self-contained query over views named after the tables
(``shop_events``, ``event_log``, ``series_points``), written independently of
the Spark code: rewrites are resolved with a window, JSON fields are typed
with ``json_type``, and time parsing pads partial dates before a cast. The
parameter values are those of :mod:`shopflow.plans.jobs` defaults.
"""

from __future__ import annotations

from shopflow.plans.jobs import AS_OF, CUTOFF, NOW

WS = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _ts(col: str) -> str:
    """SQL for the accepted event-time shapes, read as a UTC timestamp."""
    t = f"trim({col}, {WS})"
    shape = r"[0-9]{4}(-[0-9]{2}(-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?)?)?"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{shape}') AND {t} NOT LIKE '0000%' "
        f"AND (length({t}) < 13 OR substr({t}, 12, 2) < '24') "
        f"THEN try_cast(CASE length({t}) WHEN 4 THEN {t} || '-01-01' WHEN 7 THEN {t} || '-01' "
        f"ELSE {t} END AS TIMESTAMP) END)"
    )


def _timed(src: str, name: str = "timed") -> str:
    return (
        f"{name}_p AS (SELECT *, {_ts('timestamp')} AS ts FROM {src}), "
        f"{name} AS (SELECT *, strftime(ts, '%Y-%m-%d') AS day, "
        f"strftime(ts, '%Y-%m-%d %H:00:00') AS hour FROM {name}_p WHERE ts IS NOT NULL)"
    )


def _int_field(j: str, path: str, typ: str) -> str:
    return (
        f"(CASE WHEN json_type({j}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(json_extract_string({j}, '{path}') AS {typ}) END)"
    )


def _str_field(j: str, path: str) -> str:
    return f"(CASE WHEN json_type({j}, '{path}') = 'VARCHAR' THEN json_extract_string({j}, '{path}') END)"


# Log messages parsed to the raw event columns.
PARSED = (
    "msgs AS (SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' "
    "THEN decode(value) END AS j FROM event_log), "
    "env AS (SELECT j, CASE WHEN json_type(j, '$.data') = 'OBJECT' THEN json_extract(j, '$.data') END AS d "
    "FROM msgs), "
    "parsed AS (SELECT "
    f"{_str_field('j', '$.id')} AS id, "
    f"{_str_field('j', '$.timestamp')} AS timestamp, "
    f"{_str_field('d', '$.event_type')} AS event_type, "
    f"{_int_field('d', '$.user_id', 'BIGINT')} AS user_id, "
    f"{_int_field('d', '$.product_id', 'BIGINT')} AS product_id, "
    f"{_int_field('d', '$.quantity', 'INTEGER')} AS quantity, "
    "(CASE WHEN json_type(d, '$.items') = 'ARRAY' THEN list_transform("
    "CAST(json_extract(d, '$.items') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'OBJECT' THEN struct_pack("
    f"product_id := {_int_field('x', '$.product_id', 'BIGINT')}, "
    f"quantity := {_int_field('x', '$.quantity', 'INTEGER')}) END) END) AS items, "
    "(CASE WHEN json_type(d, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "THEN try_cast(json_extract_string(d, '$.total') AS DECIMAL(18,2)) END) AS total "
    "FROM env)"
)

RAW_COLS = "id, timestamp, event_type, user_id, product_id, quantity, items, total"

# Points with rewrites resolved: highest write_seq, then highest value, wins.
RESOLVED = (
    "resolved AS (SELECT layer, measurement, field, event_type, product_id, user_id, stage, ratio, "
    "timezone('UTC', time) AS time, value, is_int, write_seq FROM series_points "
    "QUALIFY row_number() OVER (PARTITION BY layer, measurement, field, event_type, product_id, "
    "user_id, stage, ratio, time ORDER BY write_seq DESC, value DESC, is_int DESC) = 1)"
)

POINT_COLS = "layer, measurement, field, event_type, product_id, user_id, stage, ratio, time, value, is_int, write_seq"

TIMED = _timed("shop_events")
LIVE = f"{PARSED}, {_timed('parsed', 'live')}"


def _with(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes) + " "


# ---- events -------------------------------------------------------------------------

TIMED_EVENTS_SQL = _with(TIMED) + f"SELECT {RAW_COLS}, ts, day, hour FROM timed"

ORDER_LINES_SQL = _with(TIMED) + (
    "SELECT order_id, day, hour, user_id, order_total, it.product_id AS product_id, "
    "it.quantity AS quantity FROM (SELECT id AS order_id, day, hour, user_id, "
    "CAST(total AS DOUBLE) AS order_total, unnest(items) AS it FROM timed WHERE event_type = 'compra')"
)

LIVE_EVENTS_ROWS = (
    "live_rows AS (SELECT id, timestamp, coalesce(event_type, 'unknown') AS event_type, user_id, "
    "coalesce(CAST(product_id AS VARCHAR), 'none') AS product_id, "
    "coalesce(CAST(quantity AS DOUBLE), 0.0) AS quantity, coalesce(CAST(total AS DOUBLE), 0.0) AS total, "
    f"coalesce({_ts('timestamp')}, TIMESTAMP '{NOW}') AS event_time FROM parsed)"
)

LIVE_EVENTS_SQL = _with(PARSED, LIVE_EVENTS_ROWS) + "SELECT * FROM live_rows"

# ---- the thirteen metrics ---------------------------------------------------------------

METRIC_BODIES = {
    "events_by_type": "SELECT event_type, count(*) AS total_eventos FROM timed GROUP BY event_type "
    "ORDER BY total_eventos DESC, event_type NULLS LAST",
    "events_per_day": "SELECT day, count(*) AS eventos_por_dia FROM timed GROUP BY day ORDER BY day",
    "events_per_hour": "SELECT hour, count(*) AS eventos_por_hora FROM timed GROUP BY hour ORDER BY hour",
    "top_viewed_products": "SELECT product_id, count(*) AS views FROM timed WHERE event_type = 'view_product' "
    "GROUP BY product_id ORDER BY views DESC, product_id NULLS LAST LIMIT 20",
    "top_viewed_per_hour": "SELECT hour, product_id, count(*) AS views FROM timed "
    "WHERE event_type = 'view_product' GROUP BY hour, product_id "
    "ORDER BY views DESC, hour, product_id NULLS LAST",
    "top_products_by_qty": "SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_qty FROM ("
    "SELECT it.product_id AS product_id, it.quantity AS quantity FROM (SELECT unnest(items) AS it "
    "FROM timed WHERE event_type = 'compra')) GROUP BY product_id "
    "ORDER BY total_qty DESC NULLS LAST, product_id NULLS LAST LIMIT 20",
    "revenue_per_day": "SELECT day, CAST(sum(total) AS DOUBLE) AS revenue_dia, count(*) AS num_orders "
    "FROM timed WHERE event_type = 'compra' GROUP BY day ORDER BY day",
    "revenue_per_hour": "SELECT hour, CAST(sum(total) AS DOUBLE) AS revenue_hora, count(*) AS num_orders "
    "FROM timed WHERE event_type = 'compra' GROUP BY hour ORDER BY hour",
    "aov": "SELECT CAST(sum(total) AS DOUBLE) / nullif(count(total), 0) AS avg_order_value "
    "FROM timed WHERE event_type = 'compra'",
    "avg_items_per_order": "SELECT avg(CAST(len(items) AS DOUBLE)) AS avg_items_per_order "
    "FROM timed WHERE event_type = 'compra'",
    "top_users": "SELECT user_id, count(*) AS total_eventos FROM timed GROUP BY user_id "
    "ORDER BY total_eventos DESC, user_id NULLS LAST LIMIT 20",
    "funnel_counts": "SELECT 'views' AS stage, v AS count FROM funnel UNION ALL "
    "SELECT 'adds', a FROM funnel UNION ALL SELECT 'buys', b FROM funnel",
    "funnel_ratios": "SELECT 'view_to_add' AS ratio, CASE WHEN v = 0 THEN 0.0 ELSE a / v END AS value "
    "FROM funnel UNION ALL SELECT 'add_to_buy', CASE WHEN a = 0 THEN 0.0 ELSE b / a END FROM funnel "
    "UNION ALL SELECT 'view_to_buy', CASE WHEN v = 0 THEN 0.0 ELSE b / v END FROM funnel",
}

FUNNEL = (
    "funnel AS (SELECT CAST(count(*) FILTER (WHERE event_type = 'view_product') AS BIGINT) AS v, "
    "CAST(count(*) FILTER (WHERE event_type IN ('agregar_carrito', 'modificar_carrito')) AS BIGINT) AS a, "
    "CAST(count(*) FILTER (WHERE event_type = 'compra') AS BIGINT) AS b FROM timed)"
)

METRIC_CTES = ", ".join(f"m_{k} AS ({v})" for k, v in METRIC_BODIES.items())


def _metric(name: str) -> str:
    return _with(TIMED, FUNNEL) + METRIC_BODIES[name]


EVENTS_BY_TYPE_SQL = _metric("events_by_type")
EVENTS_PER_DAY_SQL = _metric("events_per_day")
EVENTS_PER_HOUR_SQL = _metric("events_per_hour")
TOP_VIEWED_PRODUCTS_SQL = _metric("top_viewed_products")
TOP_VIEWED_PER_HOUR_SQL = _metric("top_viewed_per_hour")
TOP_PRODUCTS_BY_QTY_SQL = _metric("top_products_by_qty")
REVENUE_PER_DAY_SQL = _metric("revenue_per_day")
REVENUE_PER_HOUR_SQL = _metric("revenue_per_hour")
AOV_SQL = _metric("aov")
AVG_ITEMS_PER_ORDER_SQL = _metric("avg_items_per_order")
TOP_USERS_SQL = _metric("top_users")
FUNNEL_COUNTS_SQL = _metric("funnel_counts")
FUNNEL_RATIOS_SQL = _metric("funnel_ratios")

FUNNEL_USERS_SQL = _with(TIMED) + (
    "SELECT 'views' AS stage, count(DISTINCT user_id) FILTER (WHERE event_type = 'view_product') AS users "
    "FROM timed UNION ALL SELECT 'adds', count(DISTINCT user_id) FILTER (WHERE event_type IN "
    "('agregar_carrito', 'modificar_carrito')) FROM timed UNION ALL SELECT 'buys', "
    "count(DISTINCT user_id) FILTER (WHERE event_type = 'compra') FROM timed"
)

# ---- metrics as points ------------------------------------------------------------------

SNAP = f"date_trunc('second', TIMESTAMP '{AS_OF}')"

# metric -> (measurement, [(column, field, is_int)], time expression, tags {tag: expression})
POINT_RULES = {
    "revenue_per_day": ([("revenue_dia", "revenue", False), ("num_orders", "num_orders", True)],
                        "CAST(day AS TIMESTAMP)", {}),
    "revenue_per_hour": ([("revenue_hora", "revenue", False), ("num_orders", "num_orders", True)],
                         "CAST(hour AS TIMESTAMP)", {}),
    "events_per_day": ([("eventos_por_dia", "event_count", True)], "CAST(day AS TIMESTAMP)", {}),
    "events_per_hour": ([("eventos_por_hora", "event_count", True)], "CAST(hour AS TIMESTAMP)", {}),
    "top_viewed_per_hour": ([("views", "views", True)], "CAST(hour AS TIMESTAMP)",
                            {"product_id": "coalesce(CAST(product_id AS VARCHAR), 'none')"}),
    "events_by_type": ([("total_eventos", "total", True)], SNAP,
                       {"event_type": "coalesce(event_type, 'unknown')"}),
    "top_viewed_products": ([("views", "views", True)], SNAP,
                            {"product_id": "coalesce(CAST(product_id AS VARCHAR), 'none')"}),
    "top_products_by_qty": ([("total_qty", "total_qty", False)], SNAP,
                            {"product_id": "coalesce(CAST(product_id AS VARCHAR), 'none')"}),
    "aov": ([("avg_order_value", "avg_order_value", False)], SNAP, {}),
    "avg_items_per_order": ([("avg_items_per_order", "avg_items", False)], SNAP, {}),
    "top_users": ([("total_eventos", "total_events", True)], SNAP,
                  {"user_id": "coalesce(CAST(user_id AS VARCHAR), 'none')"}),
    "funnel_counts": ([("count", "count", True)], SNAP, {"stage": "stage"}),
    "funnel_ratios": ([("value", "value", False)], SNAP, {"ratio": "ratio"}),
}


def _points_body(name: str) -> str:
    fields, time_expr, tags = POINT_RULES[name]
    tag_sql = "".join(f", {expr} AS {tag}" for tag, expr in tags.items())
    parts = [
        f"SELECT '{name}' AS measurement, '{fname}' AS field{tag_sql}, {time_expr} AS time, "
        f"CAST(\"{col}\" AS DOUBLE) AS value, {str(is_int).lower()} AS is_int "
        f"FROM m_{name} WHERE \"{col}\" IS NOT NULL"
        for col, fname, is_int in fields
    ]
    return " UNION ALL ".join(parts)


def _points(name: str) -> str:
    return _with(TIMED, FUNNEL, f"m_{name} AS ({METRIC_BODIES[name]})") + _points_body(name)


POINTS_REVENUE_PER_DAY_SQL = _points("revenue_per_day")
POINTS_REVENUE_PER_HOUR_SQL = _points("revenue_per_hour")
POINTS_EVENTS_PER_DAY_SQL = _points("events_per_day")
POINTS_EVENTS_PER_HOUR_SQL = _points("events_per_hour")
POINTS_TOP_VIEWED_PER_HOUR_SQL = _points("top_viewed_per_hour")
POINTS_EVENTS_BY_TYPE_SQL = _points("events_by_type")
POINTS_TOP_VIEWED_PRODUCTS_SQL = _points("top_viewed_products")
POINTS_TOP_PRODUCTS_BY_QTY_SQL = _points("top_products_by_qty")
POINTS_AOV_SQL = _points("aov")
POINTS_AVG_ITEMS_PER_ORDER_SQL = _points("avg_items_per_order")
POINTS_TOP_USERS_SQL = _points("top_users")
POINTS_FUNNEL_COUNTS_SQL = _points("funnel_counts")
POINTS_FUNNEL_RATIOS_SQL = _points("funnel_ratios")

POINTS_SALES_SQL = _with(PARSED, LIVE_EVENTS_ROWS) + (
    "SELECT 'sales' AS measurement, 'quantity' AS field, event_type, product_id, event_time AS time, "
    "quantity AS value, false AS is_int FROM live_rows UNION ALL "
    "SELECT 'sales', 'total', event_type, product_id, event_time, total, false FROM live_rows"
)

UPSERT_POINTS_SQL = _with(RESOLVED) + f"SELECT {POINT_COLS} FROM resolved"

# Metric refresh and serving sync: rows per metric and points per metric.
REFRESH_BATCH_METRICS_SQL = _with(TIMED, FUNNEL, METRIC_CTES) + " UNION ALL ".join(
    f"SELECT '{k}' AS metric, count(*) AS rows FROM m_{k}" for k in METRIC_BODIES
)

SYNC_SERVING_LAYER_SQL = _with(
    TIMED, FUNNEL, METRIC_CTES, *[f"p_{k} AS ({_points_body(k)})" for k in METRIC_BODIES]
) + " UNION ALL ".join(
    f"SELECT '{k}' AS metric, count(*) AS points, "
    f"CASE WHEN count(*) > 0 THEN 'written' ELSE 'skipped' END AS status FROM p_{k}"
    for k in METRIC_BODIES
)

RUN_BATCH_LAYER_SQL = _with(
    PARSED, _timed("parsed"), FUNNEL, METRIC_CTES, *[f"p_{k} AS ({_points_body(k)})" for k in METRIC_BODIES],
    "stored AS (" + " UNION ALL BY NAME ".join(
        f"SELECT 'batch' AS layer, *, 1 AS write_seq FROM p_{k}" for k in METRIC_BODIES
    ) + ")",
) + f"SELECT {POINT_COLS} FROM stored"

# ---- the point store's time-range queries -----------------------------------------------


def _series(layer: str, measurement: str, field: str) -> str:
    return (
        f"s AS (SELECT * FROM resolved WHERE layer = '{layer}' AND measurement = '{measurement}' "
        f"AND field = '{field}')"
    )


def _latest(measurement: str, field: str, tag: str, order: str = "") -> str:
    return _with(RESOLVED, _series("batch", measurement, field)) + (
        f"SELECT {tag}, time, value FROM s QUALIFY row_number() OVER "
        f"(PARTITION BY {tag} ORDER BY time DESC, value DESC) = 1{order}"
    )


SELECT_SERIES_RANGE_SQL = _with(RESOLVED, _series("batch", "revenue_per_hour", "revenue")) + (
    f"SELECT {POINT_COLS} FROM s"
)
BATCH_REVENUE_HOURLY_SQL = _with(RESOLVED, _series("batch", "revenue_per_hour", "revenue")) + (
    "SELECT time, value, 'batch' AS layer FROM s ORDER BY time"
)
LIVE_REVENUE_HOURLY_SQL = _with(RESOLVED, _series("speed", "sales", "total")) + (
    "SELECT event_type, product_id, date_trunc('hour', time) + INTERVAL 1 HOUR AS time, "
    "sum(value) AS value, 'speed' AS layer FROM s GROUP BY event_type, product_id, date_trunc('hour', time)"
)
BATCH_REVENUE_DAILY_SQL = _with(RESOLVED, _series("batch", "revenue_per_day", "revenue")) + (
    "SELECT time, value FROM s ORDER BY time"
)
BATCH_EVENTS_HOURLY_SQL = _with(RESOLVED, _series("batch", "events_per_hour", "event_count")) + (
    "SELECT time, value FROM s ORDER BY time"
)
LIVE_EVENTS_HOURLY_SQL = _with(RESOLVED, _series("speed", "sales", "quantity")) + (
    "SELECT event_type, product_id, date_trunc('hour', time) + INTERVAL 1 HOUR AS time, "
    "count(*) AS value FROM s GROUP BY event_type, product_id, date_trunc('hour', time)"
)
LATEST_EVENTS_BY_TYPE_SQL = _latest("events_by_type", "total", "event_type")
LIVE_EVENTS_BY_TYPE_SQL = _with(RESOLVED, _series("speed", "sales", "quantity")) + (
    "SELECT event_type, count(*) AS value FROM s GROUP BY event_type"
)
LIVE_TOTAL_BY_PRODUCT_SQL = _with(RESOLVED, _series("speed", "sales", "total")) + (
    "SELECT product_id, sum(value) AS value FROM s GROUP BY product_id"
)
LATEST_PRODUCTS_BY_QTY_SQL = _latest("top_products_by_qty", "total_qty", "product_id")
LATEST_FUNNEL_COUNTS_SQL = _latest("funnel_counts", "count", "stage")
LATEST_FUNNEL_RATIOS_SQL = _latest("funnel_ratios", "value", "ratio")
LATEST_AOV_SQL = _with(RESOLVED, _series("batch", "aov", "avg_order_value")) + (
    "SELECT time, value FROM s ORDER BY time DESC, value DESC LIMIT 1"
)
LIVE_MEAN_TOTAL_SQL = _with(RESOLVED, _series("speed", "sales", "total")) + (
    "SELECT event_type, product_id, avg(value) AS value FROM s GROUP BY event_type, product_id"
)
LATEST_TOP_USERS_SQL = _latest(
    "top_users", "total_events", "user_id", " ORDER BY value DESC, user_id NULLS LAST"
)
LIVE_COUNT_BY_USER_SQL = _with(RESOLVED, _series("speed", "sales", "quantity")) + (
    "SELECT user_id, count(*) AS value FROM s GROUP BY user_id "
    "ORDER BY value DESC, user_id NULLS LAST LIMIT 20"
)
LATEST_SNAPSHOT_SQL = _with(RESOLVED) + (
    f"SELECT {POINT_COLS} FROM resolved WHERE layer = 'batch' AND measurement = 'top_users' "
    "AND time = (SELECT max(time) FROM resolved WHERE layer = 'batch' AND measurement = 'top_users')"
)

# ---- layers merged, and live rankings ---------------------------------------------------

CUT = f"TIMESTAMP '{CUTOFF}'"
BOTH = _with(TIMED, LIVE)

UNIFIED_REVENUE_HOURLY_SQL = BOTH + (
    "SELECT date_trunc('hour', ts) AS hour, CAST(sum(total) AS DOUBLE) AS revenue, 'batch' AS layer "
    f"FROM timed WHERE event_type = 'compra' AND ts < {CUT} GROUP BY 1 UNION ALL "
    "SELECT date_trunc('hour', ts), CAST(sum(total) AS DOUBLE), 'speed' "
    f"FROM live WHERE event_type = 'compra' AND ts >= {CUT} GROUP BY 1 ORDER BY hour"
)
UNIFIED_REVENUE_DAILY_SQL = BOTH + (
    "SELECT date_trunc('day', ts) AS day, CAST(sum(total) AS DOUBLE) AS revenue, count(*) AS num_orders, "
    f"'batch' AS layer FROM timed WHERE event_type = 'compra' AND ts < {CUT} GROUP BY 1 UNION ALL "
    "SELECT date_trunc('day', ts), CAST(sum(total) AS DOUBLE), count(*), 'speed' "
    f"FROM live WHERE event_type = 'compra' AND ts >= {CUT} GROUP BY 1"
)
UNIFIED_EVENTS_HOURLY_SQL = BOTH + (
    "SELECT date_trunc('hour', ts) AS hour, count(*) AS events, 'batch' AS layer "
    f"FROM timed WHERE ts < {CUT} GROUP BY 1 UNION ALL "
    f"SELECT date_trunc('hour', ts), count(*), 'speed' FROM live WHERE ts >= {CUT} GROUP BY 1 "
    "ORDER BY hour"
)
UNIFIED_EVENTS_BY_TYPE_SQL = BOTH + (
    "SELECT event_type, count(*) AS total FROM (SELECT event_type FROM timed "
    f"WHERE ts < {CUT} UNION ALL SELECT event_type FROM live WHERE ts >= {CUT}) "
    "GROUP BY event_type ORDER BY total DESC, event_type NULLS LAST"
)
TOP_PRODUCTS_BY_REVENUE_SQL = BOTH + (
    ", orders AS (SELECT row_number() OVER () AS oid, CAST(total * 100 AS BIGINT) AS c_total, items "
    "FROM live WHERE event_type = 'compra' AND total IS NOT NULL), "
    "lines AS (SELECT oid, c_total, unnest(items) AS it, generate_subscripts(items, 1) AS pos FROM orders), "
    "runs AS (SELECT oid, c_total, it.product_id AS product_id, coalesce(it.quantity, 0) AS q, "
    "sum(coalesce(it.quantity, 0)) OVER (PARTITION BY oid ORDER BY pos "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c, "
    "sum(coalesce(it.quantity, 0)) OVER (PARTITION BY oid) AS t FROM lines), "
    "shares AS (SELECT product_id, "
    "((c_total * c) - (((c_total * c) % t) + t) % t) // t "
    "- ((c_total * (c - q)) - (((c_total * (c - q)) % t) + t) % t) // t AS cents "
    "FROM runs WHERE t <> 0) "
    "SELECT product_id, CAST(sum(cents) AS DOUBLE) / 100 AS revenue FROM shares GROUP BY product_id "
    "ORDER BY revenue DESC, product_id NULLS LAST LIMIT 10"
)
LIVE_TOP_USERS_SQL = BOTH + (
    "SELECT user_id, count(*) AS events FROM live GROUP BY user_id "
    "ORDER BY events DESC, user_id NULLS LAST LIMIT 20"
)
LIVE_FUNNEL_COUNTS_SQL = BOTH + (
    "SELECT 'views' AS stage, count(*) FILTER (WHERE event_type = 'view_product') AS count FROM live "
    "UNION ALL SELECT 'adds', count(*) FILTER (WHERE event_type IN ('agregar_carrito', 'modificar_carrito')) "
    "FROM live UNION ALL SELECT 'buys', count(*) FILTER (WHERE event_type = 'compra') FROM live"
)
LIVE_AOV_SQL = BOTH + (
    "SELECT CAST(sum(total) AS DOUBLE) / nullif(count(total), 0) AS avg_order_value "
    "FROM live WHERE event_type = 'compra'"
)
TOP_K_VIEWED_PER_HOUR_SQL = _with(TIMED) + (
    "SELECT hour, product_id, views, CAST(rank AS INTEGER) AS rank FROM (SELECT hour, product_id, "
    "count(*) AS views, row_number() OVER (PARTITION BY hour ORDER BY count(*) DESC, "
    "product_id NULLS LAST) AS rank FROM timed WHERE event_type = 'view_product' "
    "GROUP BY hour, product_id) WHERE rank <= 5 ORDER BY hour, rank"
)

# ---- the log, parsed as the ingest and the streams read it -------------------------------

INGEST_LOG_TO_LAKE_SQL = _with(PARSED) + f"SELECT {RAW_COLS} FROM parsed"

STREAM_HOURLY_SQL = BOTH + (
    "SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, "
    "count(*) AS events, CAST(sum(total) FILTER (WHERE event_type = 'compra') AS DOUBLE) AS revenue "
    "FROM live GROUP BY 1, 2"
)
STREAM_LATE_EVENTS_SQL = BOTH + (
    "SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, "
    "count(*) AS events FROM live GROUP BY 1, 2"
)
STREAM_RUNNING_TOTALS_BY_TYPE_SQL = _with(PARSED) + (
    "SELECT event_type, count(*) AS events, CAST(sum(total) AS DOUBLE) AS total, "
    "CAST(sum(total) AS DOUBLE) / nullif(count(total), 0) AS mean_total FROM parsed GROUP BY event_type"
)
STREAM_RUNNING_TOTALS_BY_PRODUCT_SQL = _with(PARSED) + (
    "SELECT coalesce(CAST(product_id AS VARCHAR), 'none') AS product_id, count(*) AS events, "
    "CAST(sum(total) AS DOUBLE) AS total FROM parsed GROUP BY 1"
)
STREAM_RUNNING_TOTALS_BY_USER_SQL = _with(PARSED) + (
    "SELECT user_id, count(*) AS events FROM parsed GROUP BY user_id"
)

# ---- copies, rejects, journeys and layers side by side -----------------------------------------

DEDUP_EVENTS_SQL = (
    f"SELECT DISTINCT {RAW_COLS} FROM shop_events WHERE id IS NOT NULL "
    f"UNION ALL SELECT {RAW_COLS} FROM shop_events WHERE id IS NULL"
)
REJECTED_MESSAGES_SQL = (
    "WITH texts AS (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j FROM event_log), "
    "times AS (SELECT *, CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' "
    "THEN json_extract_string(j, '$.timestamp') END AS t FROM texts), "
    "judged AS (SELECT *, CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed' "
    f"WHEN t IS NULL THEN 'no_time' WHEN {_ts('t')} IS NULL THEN 'bad_time' END AS reason FROM times) "
    "SELECT topic, partition, \"offset\", broker_time, value, reason FROM judged WHERE reason IS NOT NULL"
)
PRODUCT_FUNNEL_SQL = _with(
    TIMED,
    "purchases AS (SELECT row_number() OVER () AS n, items FROM timed WHERE event_type = 'compra')",
    "lines AS (SELECT n, unnest(items) AS it FROM purchases)",
    "bought AS (SELECT it.product_id AS product_id, count(DISTINCT n) AS orders, sum(it.quantity) AS units "
    "FROM lines GROUP BY 1)",
    "seen AS (SELECT product_id, count(*) FILTER (event_type = 'view_product') AS views, "
    "count(*) FILTER (event_type <> 'view_product') AS adds FROM timed "
    "WHERE event_type IN ('view_product', 'agregar_carrito', 'modificar_carrito') GROUP BY 1)",
) + (
    "SELECT product_id, coalesce(views, 0) AS views, coalesce(adds, 0) AS adds, coalesce(orders, 0) AS orders, "
    "CAST(coalesce(units, 0) AS BIGINT) AS units, coalesce(coalesce(orders, 0) / nullif(views, 0), 0.0) AS view_to_buy "
    "FROM seen FULL JOIN bought USING (product_id) WHERE product_id IS NOT NULL"
)
USER_SESSIONS_SQL = _with(
    TIMED,
    "steps AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true) "
    "AS opens FROM timed WHERE user_id IS NOT NULL)",
    "visits AS (SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM steps)",
    "sums AS (SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events, "
    "count(*) FILTER (event_type IN ('agregar_carrito', 'modificar_carrito')) AS adds, "
    "count(*) FILTER (event_type = 'compra') AS orders, "
    "CAST(sum(total) FILTER (event_type = 'compra') AS DOUBLE) AS revenue FROM visits GROUP BY user_id, visit)",
) + "SELECT *, adds > 0 AND orders = 0 AS abandoned FROM sums"
LIVE_AGGREGATES_BY_WINDOW_END_SQL = _with(RESOLVED) + (
    "SELECT event_type, product_id, date_trunc('hour', time) + INTERVAL 1 HOUR AS time, "
    "count(*) FILTER (field = 'quantity') AS events, sum(value) FILTER (field = 'total') AS revenue "
    "FROM resolved WHERE layer = 'speed' AND measurement = 'sales' AND field IN ('quantity', 'total') "
    "GROUP BY event_type, product_id, date_trunc('hour', time)"
)
COMPARE_LAYERS_HOURLY_SQL = _with(
    RESOLVED,
    "named AS (SELECT date_trunc('hour', time) AS hour, value, layer || '/' || measurement || '/' || field AS series "
    "FROM resolved)",
    "sides AS (SELECT hour, sum(value) FILTER (series = 'batch/events_per_hour/event_count') AS batch_events, "
    "nullif(count(*) FILTER (series = 'speed/sales/quantity'), 0) AS live_events, "
    "sum(value) FILTER (series = 'batch/revenue_per_hour/revenue') AS batch_revenue, "
    "sum(value) FILTER (series = 'speed/sales/total') AS live_revenue FROM named "
    "WHERE series IN ('batch/events_per_hour/event_count', 'batch/revenue_per_hour/revenue', "
    "'speed/sales/quantity', 'speed/sales/total') GROUP BY hour)",
) + "SELECT *, live_events - batch_events AS events_diff FROM sides"

# ---- export -------------------------------------------------------------------------------


def _esc(c: str) -> str:
    return f"regexp_replace({c}, '([, =])', '\\\\\\1', 'g')"


EXPORT_LINE_PROTOCOL_SQL = (
    f"SELECT {_esc('measurement')} || concat_ws('', "
    + ", ".join(
        f"CASE WHEN {t} IS NOT NULL THEN ',{t}=' || {_esc(t)} END"
        for t in ("event_type", "product_id", "ratio", "stage", "user_id")
    )
    + ") || ' ' || field || '=' || CASE WHEN is_int THEN CAST(CAST(trunc(value) AS BIGINT) AS VARCHAR) || 'i' "
    "ELSE CAST(value AS VARCHAR) END || ' ' || CAST(epoch_ns(time) AS VARCHAR) AS line FROM series_points"
)
