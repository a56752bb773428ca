"""The event log: reading it at rest or as a stream, and parsing its messages.

A message's ``value`` is UTF-8 JSON ``{id, timestamp, data{...}}``. Parsing is
permissive: a field of the wrong JSON type is NULL while its siblings survive,
unknown keys are ignored, and a message that is not a JSON object becomes a row
of NULLs. Nothing is filtered, trimmed or case-folded.

Three transports carry the same ``value`` column:

* ``kafka``: a topic, read from the earliest offset (the Kafka connector must be
  on the classpath);
* ``parquet``: a folder of Parquet files in the broker's layout (``partition``,
  ``offset``, ``broker_time``, ``topic``, ``key``, ``value``);
* ``text``: a folder of JSON lines, as written by :func:`shopflow.plans.publish`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.time import event_time
from shopflow.schema import AS_SENT, LOG, RAW_COLUMNS
from shopflow.sources.folders import is_directory


def decode_payload(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Message bytes to text; keys, offsets and broker times are dropped unless kept."""
    return log.select(F.col("value").cast("string").alias("json"), *keep)


def parse_envelope(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages as a struct ``root`` like the envelope, NULL unless one complete JSON object.

    Spark's permissive parser ignores what follows an object, so the text is parsed as the
    first of two elements: the second is only read if the message ends where it should.
    Text fields and ``total`` stay variants, since the parser would turn numbers into text
    and text into numbers; :func:`flatten_events` takes their values.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    closed = F.from_json(F.concat(F.lit("["), "json", F.lit(',{"end":true}]')), T.ArrayType(AS_SENT), options)
    # A column of its own, so that each message is parsed once however often it is used.
    parsed = decode_payload(log, keep).select(closed.alias("closed"), *keep)
    whole = (F.size("closed") == 2) & F.get("closed", F.lit(1))["end"]
    return parsed.select(F.when(whole, F.get("closed", F.lit(0))).alias("root"), *keep)


def _text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _money(value: Column) -> Column:
    """A JSON number rounded to cents."""
    return F.when(~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), F.try_variant_get(value, "$", "decimal(18,2)"))


def flatten_events(parsed: DataFrame, root: str = "root", with_items: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lift ``data.*`` next to ``id`` and ``timestamp``: the raw event columns."""
    cols = []
    for name in RAW_COLUMNS:
        if name == "items" and not with_items:
            continue
        value = F.col(f"{root}.{name}" if name in ("id", "timestamp") else f"{root}.data.{name}")
        read = _text if name in ("id", "timestamp", "event_type") else _money if name == "total" else lambda value: value
        cols.append(read(value).alias(name))
    return parsed.select(*cols, *keep)


def parse_log(log: DataFrame, with_items: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Log messages (any transport) to flat raw events, one row per message.

    ``keep`` names columns of the log to carry along after the event columns.
    """
    return flatten_events(parse_envelope(log, keep), with_items=with_items, keep=keep)


def rejected_messages(log: DataFrame) -> DataFrame:
    """Messages that no batch metric counts, as the broker holds them, with the reason.

    ``malformed`` is no JSON object, ``no_time`` has no timestamp text, and the text of
    a ``bad_time`` names no time. Other faults reject nothing.
    """
    message = ("topic", "partition", "offset", "broker_time", "value")
    parsed = parse_envelope(log, message).select(*message, F.col("root").isNull().alias("broken"), _text(F.col("root.timestamp")).alias("timestamp"))
    reason = (
        F.when(F.col("broken"), "malformed")
        .when(F.col("timestamp").isNull(), "no_time")
        .when(event_time("timestamp").isNull(), "bad_time")
    )
    return parsed.select(*message, reason.alias("reason")).where("reason is not null")


def arrival_time(log: DataFrame) -> str | None:
    """The log's column holding when the broker stored each message, if it has one."""
    types = dict(log.dtypes)
    for name in ("broker_time", "timestamp"):     # broker layout, Kafka source
        if types.get(name) == "timestamp":
            return name
    return None


def read_log(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read the log at rest (a bounded batch)."""
    if fmt == "kafka":
        reader = spark.read.format("kafka").option("startingOffsets", "earliest")
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load()
    if fmt == "text":
        return spark.read.options(**options).text(path)
    return spark.read.options(**options).parquet(path)


def stream_table(spark: SparkSession, tables_dir: str, name: str = "event_log", **options) -> DataFrame:
    """Stream a log table kept as ``<tables_dir>/<name>.parquet``, a folder or a single file.

    A file source watches folders, so a single file is streamed from its
    parent folder with a file-name filter.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        return stream_log(spark, path, **options)
    return stream_log(spark, tables_dir, glob=f"{name}.parquet", **options)


def stream_log(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    *,
    glob: str | None = None,
    starting: str = "earliest",
    max_files_per_trigger: int | None = None,
    **options,
) -> DataFrame:
    """Read the log as a stream.

    ``starting="earliest"`` replays the whole log; ``"latest"`` reads only new
    messages and tolerates offsets that the broker has already deleted. Folders
    have no end to start at, so only Kafka takes "latest".
    """
    if starting != "earliest" and fmt != "kafka":
        raise ValueError(f"a folder is read from its start, not from {starting!r}")
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", starting)
        if starting == "latest":
            reader = reader.option("failOnDataLoss", "false")
    elif fmt == "text":
        reader = spark.readStream.format("text")
    else:
        reader = spark.readStream.format("parquet").schema(LOG)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load() if fmt == "kafka" else reader.load(path)
