"""The point store: time-series points of both layers in one Parquet table.

Layout: ``<store>/generation=<n>/layer=<layer>/measurement=<measurement>/day=<UTC day of
the time>/``. Queries name a layer and a measurement and mostly a time range, so partition
pruning skips the rest of the store. Writes only append, to the newest generation: later
writes of a series and time win when the store is read through
:func:`shopflow.operators.points.upsert_points`, and a sync or micro-batch replayed
with the same ``write_seq`` appends the same rows again, which that resolution
collapses. A write that fails commits no files.

A compaction writes the resolved points of all older generations to ``<store>/base=<n>``,
``n`` being the last of them. Reads open the newest base and only the generations after it,
so neither they nor compactions look at the files that it replaces, which can be removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.time import day_label, in_range, time_lit
from shopflow.operators.points import upsert_points
from shopflow.schema import POINT, POINT_COLUMNS
from shopflow.session import use_utc
from shopflow.sources.folders import file_system, is_whole, numbered, write_whole

PARTITIONS = ["layer", "measurement", "day"]
STORED = T.StructType([*POINT.fields, T.StructField("day", T.StringType())])


def _by_day(points: DataFrame, partitions: list[str]) -> DataFrame:
    """Points with their day, gathered so that each partition gets few files.

    Adaptive execution splits partitions that are too large for one task.
    """
    use_utc(points.sparkSession)
    return points.select(*POINT_COLUMNS, day_label("time").alias("day")).hint("rebalance", *partitions)


def write_points(points: DataFrame, store: str, layer: str | None = None, measurement: str | None = None,
                 seen: Observation | None = None) -> None:
    """Append points (all point columns) to the store.

    When the caller names the one layer and measurement of the points, they go
    straight into that folder, so writers of different measurements can run at the
    same time. Each measurement of a layer takes one writer at a time. ``seen``
    observes the number of ``points`` written.
    """
    store = _generation(store, max(numbered(points.sparkSession, store, "generation"), default=0))
    partitions = PARTITIONS if layer is None or measurement is None else ["day"]
    days = _by_day(points, partitions)
    if seen is not None:
        days = days.observe(seen, F.count(F.lit(1)).alias("points"))
    if partitions == ["day"]:
        store = f"{store}/layer={layer}/measurement={measurement}"
        days = days.drop("layer", "measurement")
    days.write.mode("append").partitionBy(*partitions).parquet(store)


def _generation(store: str, number: int) -> str:
    return f"{store.rstrip('/')}/generation={number}"


def _base(store: str, number: int) -> str:
    return f"{store.rstrip('/')}/base={number}"


def _compacted(spark: SparkSession, store: str) -> int:
    """The last generation in the newest complete base; -1 without one."""
    return max((n for n in numbered(spark, store, "base") if is_whole(spark, _base(store, n))), default=-1)


def _read(spark: SparkSession, store: str, upto: int | None = None) -> DataFrame:
    """The newest base and the generations after it, the last one being ``upto``."""
    use_utc(spark)
    done = _compacted(spark, store)
    later = [n for n in numbered(spark, store, "generation") if n > done and (upto is None or n <= upto)]
    folders = [_base(store, done)] * (done >= 0) + [_generation(store, n) for n in later]
    parts = [spark.read.schema(STORED).parquet(folder).select(*STORED.names) for folder in folders]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], STORED)


def scan_points(spark: SparkSession, store: str, layer: str | None = None, start=None, stop=None) -> DataFrame:
    """Open the store, or one layer of it; a store never written to is empty.

    ``start`` and ``stop`` keep points with ``start <= time < stop`` and open only the
    days in between.
    """
    points = _read(spark, store)
    if layer is not None:
        points = points.where(F.col("layer") == layer)
    if start is not None:
        points = points.where(F.col("day") >= day_label(time_lit(start)))
    if stop is not None:
        points = points.where(F.col("day") <= day_label(time_lit(stop)))
    return points.where(in_range("time", start, stop)).select(*POINT_COLUMNS)


def compact_points(spark: SparkSession, store: str, writing: bool = True) -> int:
    """Write the store's resolved points (one per series and time) as its new base.

    Each day of a measurement becomes one file, or a few if it is large. Each point keeps
    the write sequence that won, so later writes still replace it. Writers go on meanwhile,
    in a generation that this call opens. One of them may still be busy in the generation
    before, so that one is left to the next compaction: no write may last longer than the
    time between two. If nobody is ``writing``, it is compacted too. Returns the last
    generation in the base, -1 if there is none yet. Nothing is removed from ``store``.
    """
    newest = max(numbered(spark, store, "generation"), default=0)
    fs, opened = file_system(spark, _generation(store, newest + 1))
    fs.mkdirs(opened)
    upto = newest - 1 if writing else newest
    if upto > _compacted(spark, store):
        write_whole(_by_day(upsert_points(_read(spark, store, upto)), PARTITIONS), _base(store, upto), tuple(PARTITIONS))
    return _compacted(spark, store)
