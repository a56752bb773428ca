"""Stream the event log into the raw event lake.

Every message becomes one flat row, malformed ones included (as a row of
NULLs): nothing is filtered or deduplicated. The file sink commits each
micro-batch to its own manifest together with the source offsets in the
checkpoint, so a restart on the same checkpoint resumes after the last
committed batch and never writes a message twice, even when the previous
run stopped between writing a batch and committing it.

Next to the raw columns the lake keeps the parsed time ``ts`` and a ``day``
partition, so time-bounded reads prune whole days; messages without a usable
time land in the default partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.time import day_label, event_time
from shopflow.schema import RAW_COLUMNS
from shopflow.sources.log import parse_log


def lake_rows(log: DataFrame) -> DataFrame:
    """Log messages as lake rows: the raw columns, ``ts`` and ``day``."""
    raw = parse_log(log)
    return raw.withColumn("ts", event_time("timestamp")).withColumn("day", day_label("ts"))


def start_ingest(
    log_stream: DataFrame, lake: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the append-only ingest; ``trigger`` defaults to back-to-back micro-batches."""
    writer = (
        lake_rows(log_stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .partitionBy("day")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(lake)


def ingest_available(log_stream: DataFrame, lake: str, checkpoint: str) -> StreamingQuery:
    """Ingest everything the log holds now, then stop (a bounded run)."""
    query = start_ingest(log_stream, lake, checkpoint, {"availableNow": True})
    query.awaitTermination()
    return query


def lake_events(lake: DataFrame) -> DataFrame:
    """The raw event columns of a lake scan."""
    return lake.select(*RAW_COLUMNS)
