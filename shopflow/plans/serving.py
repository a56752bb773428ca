"""Publish the metric tables to the batch layer of the point store.

One sync stamps every snapshot metric with the same ``as_of`` and writes all
its points with one ``write_seq``. Each metric is converted and written on
its own, so a missing table is skipped and a failing one is reported while
the others are still published. Only the per-metric status rows come back
to the driver.

The store notes in ``_synced`` which run of the metrics each of them was last published
from. With that, a sync can be limited to the days that were computed since: recent
ones, and old ones that got late events. A metric that failed is due again next time.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.time import day_label, time_lit
from shopflow.operators.points import POINT_SPECS, as_stored, metric_points
from shopflow.plans.refresh import refresh_metrics
from shopflow.sources.lake import latest_run, scan_metric_table, scan_raw_lake
from shopflow.sources.points import write_points
from shopflow.streaming.ingest import ingest_available

log = logging.getLogger(__name__)

STATUS_SCHEMA = "metric string, points bigint, status string"
SYNCED_SCHEMA = "metric string, run string"
#: Sorts after every day label, so that no day is recomputed unless it changed.
AFTER_ALL_DAYS = "~"


def sync_metric(metric: DataFrame, name: str, store: str, as_of, write_seq: int, since=None,
                days: DataFrame | None = None) -> int:
    """Write one metric's points; returns how many were written.

    With ``since``, a time-series metric (per day or hour) only writes points
    from that time on, and with ``days`` only those of the days listed there; snapshot
    metrics are always written whole.
    """
    spec = POINT_SPECS[name]
    points = metric_points(metric, spec, as_of)
    if since is not None and spec.time in ("day", "hour"):
        points = points.where(F.col("time") >= time_lit(since))
    if days is not None and spec.time in ("day", "hour"):
        points = points.join(days.select("day"), day_label("time") == F.col("day"), "left_semi")
    points = as_stored(points, "batch", write_seq)
    seen = Observation(f"sync-{name}")
    write_points(points, store, "batch", spec.measurement, seen)
    return int(seen.get["points"])


def _synced_runs(spark: SparkSession, store: str) -> dict[str, str]:
    """The run of the metrics that each one was last published from."""
    try:
        noted = spark.read.schema(SYNCED_SCHEMA).parquet(f"{store.rstrip('/')}/_synced")
        return {r.metric: r.run for r in noted.groupBy("metric").agg(F.max("run").alias("run")).collect()}
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return {}


def sync_serving(
    spark: SparkSession, metric_root: str, store: str, as_of, write_seq: int, parallel: int = 8,
    since=None, changed: bool = False,
) -> DataFrame:
    """Publish the newest committed metric set; returns ``(metric, points, status)``.

    Metrics are converted and written by up to ``parallel`` concurrent Spark jobs.
    ``since`` limits the time-series metrics to recent points, and ``changed`` to days
    that refreshes have computed since the metric was last published to this store; other
    points in the store stay as they are.
    """
    run = latest_run(spark, metric_root)
    days = scan_metric_table(spark, metric_root, "_days", run) if changed else None
    synced = _synced_runs(spark, store) if changed else {}

    def publish(name: str):
        try:
            metric = scan_metric_table(spark, metric_root, name, run)
            if metric is None:
                return name, 0, "skipped"
            due = None if days is None else days.where(F.col("run") > synced.get(name, ""))
            written = sync_metric(metric, name, store, as_of, write_seq, since, due)
            return name, written, "written" if written else "skipped"
        except Exception:
            # One failed metric must not stop the others.
            log.exception("sync of metric %s failed", name)
            return name, 0, "failed"

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = list(pool.map(publish, POINT_SPECS))
    done = [(name, run) for name, _, status in rows if status != "failed" and run is not None and since is None]
    if done:
        spark.createDataFrame(done, SYNCED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store.rstrip('/')}/_synced")
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def update_batch_layer(
    log_stream: DataFrame, lake: str, checkpoint: str, metric_root: str, store: str, as_of, write_seq: int
) -> DataFrame:
    """Bring lake, metrics and published points up to date with what the log holds now.

    New messages are appended to the lake. Only days that got some are computed again, old
    ones included, and only their points are published; the all-time metrics are published
    whole, stamped with ``as_of``. Returns the status rows of the sync.
    """
    spark = log_stream.sparkSession
    ingest_available(log_stream, lake, checkpoint)
    refresh_metrics(spark, scan_raw_lake(spark, lake), metric_root, since_day=AFTER_ALL_DAYS)
    return sync_serving(spark, metric_root, store, as_of, write_seq, changed=True)
