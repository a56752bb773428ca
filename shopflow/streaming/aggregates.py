"""Live aggregates kept current from the log stream.

Totals without a lateness limit need no memory of earlier messages: each micro-batch is
summed on its own and stored, and a read adds the sums up. So late messages change the
hour they belong to, and the stream keeps no state however many hours or users there are.

With a lateness limit, Spark keeps the hours that can still change and drops messages
that come later. What moves the limit is a message's time, but never beyond its arrival,
so that one dated far ahead doesn't make the following ones late.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.time import event_time
from shopflow.schema import LOG, PURCHASE
from shopflow.session import use_utc
from shopflow.sources.log import arrival_time, parse_log
from shopflow.streaming.generations import Generations
from shopflow.streaming.progress import first_batch

MONEY = "decimal(38,2)"


@dataclass(frozen=True)
class Totals:
    """Sums per key that can be added up over any parts of the log.

    ``events`` turns messages into rows with ``keys``. ``sums`` are SQL aggregates by name,
    each the sum of what it is over the parts, and ``shown`` what a reader sees of them.
    """

    events: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    sums: dict[str, str]
    shown: tuple[str, ...]

    def of(self, log: DataFrame) -> DataFrame:
        """One row per key with the sums over a bounded part of the log."""
        return self.events(log).groupBy(*self.keys).agg(*(F.expr(sql).alias(name) for name, sql in self.sums.items()))

    def add(self, parts: DataFrame) -> DataFrame:
        """One row per key with the sums over all micro-batches, each counted once."""
        once = parts.select(*self.keys, *self.sums, "batch").distinct()
        return once.groupBy(*self.keys).agg(*(F.sum(name).alias(name) for name in self.sums))

    def show(self, added: DataFrame) -> DataFrame:
        return added.selectExpr(*self.shown)


def _timed(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages with a usable time, and the UTC hour they belong to."""
    timed = parse_log(log, with_items=False, keep=keep).withColumn("ts", event_time("timestamp"))
    return timed.where("ts is not null").withColumn("window_start", F.date_trunc("hour", "ts"))


def _all(log: DataFrame) -> DataFrame:
    return parse_log(log, with_items=False)


def _by_product_tag(log: DataFrame) -> DataFrame:
    return _all(log).withColumn("product_id", F.coalesce(F.col("product_id").cast("string"), F.lit("none")))


WINDOW = ("window_start", "window_start + interval 1 hour AS window_end")
SALES = {"events": "count(*)", "total": f"cast(sum(total) AS {MONEY})"}

#: Per UTC hour: messages with a usable time, and exact purchase revenue.
HOURLY_TOTALS = Totals(
    _timed, ("window_start",),
    {"events": "count(*)", "revenue": f"cast(sum(if(event_type = '{PURCHASE}', total, null)) AS {MONEY})"},
    (*WINDOW, "events", "cast(revenue AS double) AS revenue"),
)
#: Per UTC hour: messages with a usable time.
HOURLY_COUNTS = Totals(_timed, ("window_start",), {"events": "count(*)"}, (*WINDOW, "events"))
#: Per exact event type (NULL is a group): messages, exact sales sum and mean sale total.
TOTALS_BY_TYPE = Totals(
    _all, ("event_type",), SALES | {"sales": "count(total)"},
    ("event_type", "events", "cast(total AS double) AS total",
     "try_divide(cast(total AS double), cast(sales AS double)) AS mean_total"),
)
#: Per product tag of the speed layer (``none`` for purchases): messages and exact sales sum.
TOTALS_BY_PRODUCT = Totals(_by_product_tag, ("product_id",), SALES, ("product_id", "events", "cast(total AS double) AS total"))
#: Per user (NULL is a group): messages, ranked when read.
TOTALS_BY_USER = Totals(_all, ("user_id",), {"events": "count(*)"}, ("user_id", "events"))


def start_totals(
    log_stream: DataFrame, totals: Totals, path: str, checkpoint: str, trigger: dict | None = None, batches: int = 100
) -> StreamingQuery:
    """Keep ``totals`` of the log current at ``path``, in generations of so many micro-batches.

    A run on a new checkpoint counts from the log's start again, and replaces what earlier
    checkpoints wrote.
    """
    use_utc(log_stream.sparkSession)
    first = first_batch(log_stream.sparkSession, checkpoint)
    results = Generations(path, totals.add, batches)
    return _start(log_stream.writeStream, lambda batch, number: results.write(totals.of(batch), first, number), checkpoint, trigger)


def read_totals(spark: SparkSession, totals: Totals, path: str) -> DataFrame:
    """The totals over all messages that :func:`start_totals` has stored; none if it never ran."""
    use_utc(spark)
    added = Generations(path, totals.add).read(spark)
    return totals.show(totals.of(spark.createDataFrame([], LOG)) if added is None else added)


def _start(writer, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def hourly_counts_in_time(log: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Hourly counts of a stream, without messages that come more than ``delay`` late.

    An hour has a row for each hour in which its messages came to count, mostly only its own:
    a message dated after its arrival belongs to the hour it names, but is late or in time
    by its arrival. Spark drops the state of hours that the limit has passed.
    """
    arrival = arrival_time(log)
    arrived = log.withColumn("_arrival", F.current_timestamp() if arrival is None else F.col(arrival))
    timed = _timed(arrived, keep=("_arrival",)).withColumn("seen", F.least("ts", "_arrival")).withWatermark("seen", delay)
    counted = timed.groupBy(F.window("seen", "1 hour").alias("seen"), "window_start").agg(F.count("*").alias("events"))
    return counted.select("window_start", F.col("seen.start").alias("seen"), "events")


def _newest(rows: DataFrame) -> DataFrame:
    """The count that the last micro-batch to change it gave."""
    return rows.groupBy("window_start", "seen").agg(F.max_by("events", "batch").alias("events"))


def start_hourly_counts_in_time(
    log_stream: DataFrame, path: str, checkpoint: str, delay: str = "1 hour", trigger: dict | None = None, batches: int = 100
) -> StreamingQuery:
    """Keep :func:`hourly_counts_in_time` of the log current at ``path``."""
    use_utc(log_stream.sparkSession)
    first = first_batch(log_stream.sparkSession, checkpoint)
    results = Generations(path, _newest, batches)
    counted = hourly_counts_in_time(log_stream, delay).writeStream.outputMode("update")
    return _start(counted, lambda batch, number: results.write(batch, first, number), checkpoint, trigger)


def read_hourly_counts_in_time(spark: SparkSession, path: str) -> DataFrame:
    """``(window_start, window_end, events)`` as far as the stream has come."""
    counts = Generations(path, _newest).read(spark)
    if counts is None:
        return read_totals(spark, HOURLY_COUNTS, path)
    return counts.groupBy("window_start").agg(F.sum("events").alias("events")).selectExpr(*WINDOW, "events")
