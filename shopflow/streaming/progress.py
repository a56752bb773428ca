"""What a stream keeps beside Spark's own progress, in its checkpoint folder."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _kept(spark: SparkSession, path: str, schema: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The small table at ``path``; the first call makes it, as one file, so whole or not at all."""
    try:
        kept = spark.read.schema(schema).parquet(path)
        if not kept.isEmpty():
            return kept
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    make().coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def first_batch(spark: SparkSession, checkpoint: str) -> int:
    """The number of the checkpoint's first micro-batch, the same after each restart.

    Spark counts micro-batches from 0 in each checkpoint. Counting on from the
    microsecond in which the checkpoint was first used makes what a later checkpoint
    writes to the same place count as newer.
    """
    schema = "first bigint"
    kept = _kept(spark, f"{checkpoint.rstrip('/')}/_first_batch", schema,
                 lambda: spark.createDataFrame([(time.time_ns() // 1000,)], schema))
    return kept.first()["first"]


def from_first_start(stream: DataFrame, log: DataFrame, checkpoint: str) -> DataFrame:
    """Only messages that came after the log's end at the first start on this checkpoint.

    ``log`` is the same log at rest, with ``topic``, ``partition`` and ``offset``. Its
    ends, one row per partition, are kept, so that a restart reads on where it stopped.
    A partition that didn't exist then is read from its start.
    """
    spark = stream.sparkSession
    schema = "topic string, partition int, first bigint"
    # The row without a topic matches no message; it shows that an empty log's end was noted.
    noted = spark.createDataFrame([(None, None, 0)], schema)
    ends = _kept(
        spark, f"{checkpoint.rstrip('/')}/_first_offsets", schema,
        lambda: log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("first")).unionByName(noted),
    )
    later = F.col("first").isNull() | (F.col("offset") >= F.col("first"))
    return stream.join(ends, ["topic", "partition"], "left").where(later).select(*stream.columns)
