"""Recompute the thirteen metric tables from the raw lake and publish them as one set.

A refresh first writes three per-day intermediates, each under ``<root>/<name>/run=<id>``:

1. ``_rollup``: the hour x type x product rollup of event measures, from which
   eleven metrics are derived (at most one row per hour, event type and product);
2. ``_user_days``: events per day and user, for ``top_users``;
3. ``_line_days``: units bought per day and product, for ``top_products_by_qty``.

Each is one pass over a few columns of the lake with map-side partial
aggregation, so even a user or product holding a large share of all events
reaches the shuffle as one row per task. The written intermediates cut the
lineage: the thirteen tables are computed from them, not from the lake, and a
lost executor costs a re-read of small tables.

A run also lists its days in ``_days``: how many events each has, and which run's
intermediates hold it. With ``since_day`` only days from it on are recomputed, and
earlier days whose number of events has changed, since rows can arrive late. The
other days stay where an earlier run wrote them, so that run's intermediates must be kept as
long as the newest ``_days`` names it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import events as ev
from shopflow.operators import metrics as m
from shopflow.session import run_id
from shopflow.sources.lake import commit_run, latest_run, scan_metric_table, write_metric_table

METRIC_NAMES = [
    "events_by_type",
    "events_per_day",
    "events_per_hour",
    "top_viewed_products",
    "top_viewed_per_hour",
    "top_products_by_qty",
    "revenue_per_day",
    "revenue_per_hour",
    "aov",
    "avg_items_per_order",
    "top_users",
    "funnel_counts",
    "funnel_ratios",
]

# Metrics derived from the hour x type x product rollup; stored tables are not sorted.
FROM_ROLLUP = {
    "events_by_type": partial(m.events_by_type, ordered=False),
    "events_per_day": partial(m.events_per_day, ordered=False),
    "events_per_hour": partial(m.events_per_hour, ordered=False),
    "top_viewed_products": m.top_viewed_products,
    "top_viewed_per_hour": partial(m.top_viewed_per_hour, ordered=False),
    "revenue_per_day": partial(m.revenue_per_day, ordered=False),
    "revenue_per_hour": partial(m.revenue_per_hour, ordered=False),
    "aov": m.aov,
    "avg_items_per_order": m.avg_items_per_order,
    "funnel_counts": m.funnel_counts,
    "funnel_ratios": m.funnel_ratios,
}


INTERMEDIATES = ["_rollup", "_user_days", "_line_days"]


def intermediates(timed: DataFrame) -> dict[str, DataFrame]:
    """The per-day intermediates of timed events."""
    measures = m.event_measures(timed)
    return {
        "_rollup": m.event_rollup(measures),
        "_user_days": measures.groupBy("day", "user_id").agg(F.sum("n").alias("n")),
        "_line_days": ev.order_lines(timed)
        .groupBy("day", "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("quantity")),
    }


def day_holders(timed: DataFrame, previous: DataFrame, run: str, since_day: str) -> DataFrame:
    """``(day, events, run)``: ``run`` for days to recompute, else the run that holds them.

    Counting reads only event times, and no column at all of a lake partitioned by day.
    """
    before = previous.select("day", F.col("events").alias("had"), F.col("run").alias("holder"))
    counts = timed.groupBy("day").agg(F.count(F.lit(1)).alias("events"))
    same = (F.col("day") < since_day) & F.col("events").eqNullSafe(F.col("had"))
    return counts.join(before, "day", "left").select(
        "day", "events", F.when(same, F.col("holder")).otherwise(F.lit(run)).alias("run")
    )


def events_to_recompute(timed: DataFrame, days: DataFrame, run: str) -> DataFrame:
    """The events of the days that ``run`` holds; a lake partitioned by day reads only those."""
    return timed.join(days.where(F.col("run") == run), "day", "left_semi")


def metrics_from(parts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All thirteen metrics from the intermediates; their measures add up across days."""
    tables = {name: fn(parts["_rollup"]) for name, fn in FROM_ROLLUP.items()}
    tables["top_users"] = m.top_users(parts["_user_days"])
    tables["top_products_by_qty"] = m.top_products_by_qty(parts["_line_days"])
    return {name: tables[name] for name in METRIC_NAMES}


def metric_tables(raw: DataFrame) -> dict[str, DataFrame]:
    """All thirteen metrics as lazy DataFrames over the raw events."""
    return metrics_from(intermediates(ev.timed_events(raw)))


def _write_all(tables: dict[str, DataFrame], root: str, run: str, parallel: int) -> list[tuple[str, int]]:
    def write(item):
        name, table = item
        seen = Observation(name)
        table = table.observe(seen, F.count(F.lit(1)).alias("rows"))
        if name in INTERMEDIATES:
            table.write.parquet(_held_by(root, name, run))
        else:
            write_metric_table(table, root, run, name)
        return name, int(seen.get["rows"])

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(write, tables.items()))


def _held_by(root: str, name: str, run: str) -> str:
    """Where a run keeps the days of an intermediate that it computed."""
    return f"{root.rstrip('/')}/{name}/run={run}"


def _stored_days(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest published run's list of days, or None if there is none."""
    newest = latest_run(spark, root)
    return None if newest is None else scan_metric_table(spark, root, "_days", newest)


def refresh_metrics(
    spark: SparkSession, raw: DataFrame, root: str, run: str | None = None, parallel: int = 8,
    since_day: str | None = None,
) -> DataFrame:
    """Write the intermediates and all thirteen tables under a new run of ``root``, then publish it.

    Tables are written by up to ``parallel`` concurrent Spark jobs. With ``since_day``
    and an earlier run, only days from it on and days with late events are recomputed.
    Returns ``(metric, rows)``: the row count of each written metric table.
    """
    run = run or run_id()
    timed = ev.timed_events(raw)
    previous = None if since_day is None else _stored_days(spark, root)
    if previous is None:
        _write_all(intermediates(timed), root, run, parallel)
        held = {name: spark.read.parquet(_held_by(root, name, run)) for name in INTERMEDIATES}
        days = held["_rollup"].groupBy("day").agg(F.sum("n").alias("events")).withColumn("run", F.lit(run))
        tables = metrics_from(held) | {"_days": days}
    else:
        days = spark.read.parquet(
            write_metric_table(day_holders(timed, previous, run, since_day), root, run, "_days")
        )
        _write_all(intermediates(events_to_recompute(timed, days, run)), root, run, parallel)
        tables = metrics_from({
            name: spark.read.parquet(f"{root.rstrip('/')}/{name}").join(days, ["day", "run"], "left_semi")
            for name in INTERMEDIATES
        })
    counts = dict(_write_all(tables, root, run, parallel))
    commit_run(spark, root, run)
    return spark.createDataFrame([(name, counts[name]) for name in METRIC_NAMES], "metric string, rows bigint")


def metric_list(spark: SparkSession, root: str) -> DataFrame:
    """The published tables as one list: ``(metric, bucket, member, measure, value)``.

    ``bucket`` is a row's day or hour and ``member`` its type, product, user, stage or
    ratio; each remaining column of a table gives a row of its own.
    """
    run = latest_run(spark, root)
    parts = []
    for name in METRIC_NAMES:
        table = scan_metric_table(spark, root, name, run)

        def label(*names: str) -> Column:
            found = [F.col(c).cast("string") for c in names if c in table.columns]
            return found[0] if found else F.lit(None).cast("string")

        keys = ("day", "hour", "event_type", "product_id", "user_id", "stage", "ratio")
        measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                    for c in table.columns if c not in keys]
        parts.append(table.select(F.lit(name).alias("metric"), label(*keys[:2]).alias("bucket"),
                                  label(*keys[2:]).alias("member"), F.inline(F.array(*measures))))
    return reduce(DataFrame.unionByName, parts)
