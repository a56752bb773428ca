"""Encode raw events as JSON envelopes and append them to the event log.

The envelope is ``{id, timestamp, data{event_type, user_id, product_id,
quantity, items, total}}``; keys whose value is NULL are left out and text is
kept exactly. Parsing the envelope back (:func:`shopflow.sources.log.parse_log`)
gives the source row again, all-NULL rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.schema import RAW_COLUMNS


def encode_events(raw: DataFrame) -> DataFrame:
    """One ``value`` (JSON text) per raw event."""
    data = F.struct(*[F.col(c) for c in RAW_COLUMNS[2:]]).alias("data")
    envelope = F.struct(F.col("id"), F.col("timestamp"), data)
    return raw.select(F.to_json(envelope, {"ignoreNullFields": "true"}).alias("value"))


def publish_events(raw: DataFrame, target: str, fmt: str = "text", **options) -> None:
    """Append encoded events to a text folder of JSON lines, or to a Kafka topic.

    For Kafka, pass ``topic`` and ``kafka.bootstrap.servers`` in ``options``.
    """
    encoded = encode_events(raw)
    if fmt == "kafka":
        encoded.selectExpr("CAST(value AS BINARY) AS value").write.format("kafka").options(
            **options
        ).save()
    else:
        encoded.write.mode("append").options(**options).text(target)


def publish_stream(raw_stream: DataFrame, target: str, checkpoint: str, fmt: str = "text",
                   trigger: dict | None = None, **options) -> StreamingQuery:
    """Keep publishing events from a stream of raw events."""
    encoded = encode_events(raw_stream)
    if fmt == "kafka":
        encoded = encoded.selectExpr("CAST(value AS BINARY) AS value")
    writer = (
        encoded.writeStream.format(fmt)
        .option("checkpointLocation", checkpoint)
        .options(**options)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
    )
    return writer.start() if fmt == "kafka" else writer.start(target)
