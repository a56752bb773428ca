"""The speed layer: live log messages become sales points in the point store.

Each non-empty micro-batch is converted on the executors and appended to the
point store with a ``write_seq`` that rises with every micro-batch, also on a new
checkpoint. A write error fails the
batch instead of being lost; after a restart the stream replays the batch
from the checkpoint. A replayed batch appends the same points again under
the same ``write_seq``, and reads collapse them; messages without a usable
time are stamped with a fixed ``now`` or their broker arrival time, so they
repeat exactly too. An optional preview shows the parsed events of the same
stream.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators.events import live_events
from shopflow.operators.points import as_stored, sales_points
from shopflow.sources.log import arrival_time, parse_log
from shopflow.sources.points import write_points
from shopflow.streaming.progress import first_batch


def live_points(log: DataFrame, now=None, write_seq=0) -> DataFrame:
    """Stored speed-layer points for a batch of log messages.

    Without ``now``, a message with no usable time is stamped with its arrival
    at the broker when the log has that column, so a replayed batch gives the
    same points; otherwise with the current time.
    """
    arrival = arrival_time(log) if now is None else None
    if arrival is None:
        events = live_events(parse_log(log, with_items=False), now)
    else:
        parsed = parse_log(log.withColumn("_arrival", F.col(arrival)), with_items=False, keep=("_arrival",))
        events = live_events(parsed, F.col("_arrival"))
    return as_stored(sales_points(events), "speed", write_seq)


def points_writer(store: str, now=None, first: int = 0):
    """The micro-batch callback that stores one batch's points; ``first`` is the number of batch 0."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        write_points(live_points(batch, now, first + batch_id), store, "speed", "sales")

    return write


def start_live_points(
    log_stream: DataFrame,
    store: str,
    checkpoint: str,
    now=None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the speed layer current; ``now`` stamps messages without a usable time."""
    first = first_batch(log_stream.sparkSession, checkpoint)
    writer = (
        log_stream.writeStream.foreachBatch(points_writer(store, now, first))
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def digest(rows: DataFrame) -> tuple[int, int]:
    """The number of rows and the sum of their hashes, equal for equal rows in any order."""
    hashed = F.xxhash64(*rows.columns) if "digest" not in rows.columns else F.col("digest")
    found = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(hashed.cast("decimal(38,0)")).alias("sum")).first()
    return found["n"], int(found["sum"] or 0)


def print_rows(batch_id: int, out=None):
    """Print each row in full, one line per row, where its partition lives; pass on the rows' hashes."""

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = out if out is not None else sys.stderr
        for batch in batches:
            for row in batch.drop_columns(["digest"]).to_pylist():
                print(f"batch {batch_id}: {row!r}", file=target)
            yield batch.select(["digest"])

    return show


def preview_writer(out=None, shown: dict[int, tuple[int, int]] | None = None):
    """The micro-batch callback that shows the parsed events of a batch, untruncated.

    The executors print their own partitions, so no batch is collected to the
    driver. ``shown`` gets the :func:`digest` of the printed rows of each batch.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        hashed = batch.withColumn("digest", F.xxhash64(*batch.columns))
        printed = digest(hashed.mapInArrow(print_rows(batch_id, out), "digest long"))
        if shown is not None:
            shown[batch_id] = printed

    return show


def start_preview(
    log_stream: DataFrame, checkpoint: str, out=None, trigger: dict | None = None,
    shown: dict[int, tuple[int, int]] | None = None,
) -> StreamingQuery:
    """Show the parsed, flattened events of every micro-batch; nothing is stored."""
    writer = (
        parse_log(log_stream).writeStream.foreachBatch(preview_writer(out, shown))
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_fanout(
    log_stream: DataFrame, store: str, checkpoint_root: str, now=None,
    preview: bool = False, trigger: dict | None = None, out=None,
) -> list[StreamingQuery]:
    """The point sink and, optionally, the preview, from one stream definition."""
    queries = [start_live_points(log_stream, store, f"{checkpoint_root}/points", now, trigger)]
    if preview:
        queries.append(start_preview(log_stream, f"{checkpoint_root}/preview", out=out, trigger=trigger))
    return queries


def stop_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.stop()
