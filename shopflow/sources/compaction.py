"""Fewer, larger files for the raw lake, without touching the files that the ingest wrote.

A compaction writes chosen days anew under ``<out>/run=<id>`` and then lists the files
that these replace in ``<out>/_replaced``. That list is one small file, so readers of
:func:`scan_compacted_lake` see a day's old or its new files, never both. Files that the
ingest adds meanwhile are on no list and stay. Nothing is deleted: replaced files can be
removed once no reader uses them.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopflow.schema import LAKE
from shopflow.session import run_id
from shopflow.sources.lake import run_dir, scan_raw_lake

#: The folder name of rows without a usable time.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"
REPORT = "day string, files_before bigint, files_after bigint"


def _day(file: str) -> str | None:
    day = re.search(r"/day=([^/]+)/[^/]+$", file).group(1)
    return None if day == NO_DAY else day


def _current_files(spark: SparkSession, lake: str, out: str) -> tuple[list[str], list[str]]:
    """The files that hold the lake now: those of the ingest and compacted ones."""
    try:
        replaced = spark.read.schema("file string, run string").parquet(f"{out}/_replaced").collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        replaced = []
    gone = {row.file for row in replaced}
    written = [file for run in {row.run for row in replaced}
               for file in spark.read.schema(LAKE).parquet(run_dir(out, run)).inputFiles()]
    ingested = scan_raw_lake(spark, lake).inputFiles()
    return [f for f in ingested if f not in gone], [f for f in written if f not in gone]


def _read(spark: SparkSession, lake: str, out: str, ingested: list[str], compacted: list[str]) -> DataFrame:
    rows = spark.createDataFrame([], LAKE)
    for base, files in ((lake, ingested), (out, compacted)):
        if files:
            part = spark.read.schema(LAKE).option("basePath", base).parquet(*files)
            rows = rows.unionByName(part.select(*LAKE.names))
    return rows


def scan_compacted_lake(spark: SparkSession, lake: str, out: str) -> DataFrame:
    """The whole lake, from compacted files where there are any."""
    return _read(spark, lake, out, *_current_files(spark, lake, out))


def compact_lake(spark: SparkSession, lake: str, out: str, days: list[str | None] | None = None) -> DataFrame:
    """Rewrite ``days`` (all by default; None stands for rows without a time) into few files.

    Days in one file, and days without files since their last compaction, stay as they
    are. Returns ``(day, files_before, files_after)`` of the rewritten days.
    """
    ingested, compacted = _current_files(spark, lake, out)
    before = Counter(map(_day, ingested + compacted))
    chosen = {day for day in map(_day, ingested) if before[day] > 1 and (days is None or day in days)}
    if not chosen:
        return spark.createDataFrame([], REPORT)
    ingested, compacted = ([f for f in files if _day(f) in chosen] for files in (ingested, compacted))
    run = run_id()
    rows = _read(spark, lake, out, ingested, compacted)
    rows.hint("rebalance", "day").write.partitionBy("day").parquet(run_dir(out, run))
    after = Counter(map(_day, spark.read.schema(LAKE).parquet(run_dir(out, run)).inputFiles()))
    replaced = spark.createDataFrame([(file,) for file in ingested + compacted], "file string")
    replaced.coalesce(1).write.parquet(f"{out}/_replaced/run={run}")
    report = spark.createDataFrame([(day, before[day], after[day]) for day in chosen], REPORT)
    return report.orderBy(col("day").asc_nulls_last())
