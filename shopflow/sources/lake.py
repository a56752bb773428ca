"""The raw event lake and the published metric tables.

Metric tables are written as a *set*: every refresh writes all tables into a
new run folder ``<root>/run=<id>/<metric>`` and, only after every table is
complete, adds one row naming the run to the commit log ``<root>/_runs``.
Readers open the newest committed run, so they never see old and new tables
mixed, and a failed refresh leaves the previous set in place. Old runs stay
until an operator removes them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.schema import LAKE


def scan_raw_lake(spark: SparkSession, path: str) -> DataFrame:
    """All committed raw events of a lake written by the streaming ingest (empty if none)."""
    try:
        return spark.read.schema(LAKE).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], LAKE)


def run_dir(root: str, run: str) -> str:
    return f"{root.rstrip('/')}/run={run}"


def write_metric_table(df: DataFrame, root: str, run: str, name: str) -> str:
    """Write one table of a run; a run's folders are new, so nothing is replaced."""
    path = f"{run_dir(root, run)}/{name}"
    df.write.parquet(path)
    return path


def commit_run(spark: SparkSession, root: str, run: str) -> None:
    """Publish a run: readers switch to it once its commit row is written.

    Each commit row goes into a folder of its own, so refreshes that finish at
    the same time do not share a write.
    """
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    row = spark.createDataFrame([(run, now)], "run string, committed_at timestamp")
    row.coalesce(1).write.parquet(f"{root.rstrip('/')}/_runs/commit={run}")


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Id of the newest committed run, or None when nothing was published."""
    try:
        runs = spark.read.schema("run string, committed_at timestamp").parquet(f"{root.rstrip('/')}/_runs")
    except AnalysisException:
        return None
    newest = runs.agg(F.max("run").alias("run")).first()
    return newest["run"] if newest else None


def scan_metric_table(spark: SparkSession, root: str, name: str, run: str | None = None) -> DataFrame | None:
    """One published metric table, or None when it is missing.

    Other read errors are raised to the caller.
    """
    run = run or latest_run(spark, root)
    if run is None:
        return None
    try:
        return spark.read.parquet(f"{run_dir(root, run)}/{name}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
