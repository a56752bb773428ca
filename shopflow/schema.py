"""Schemas shared by the wire log, the raw event lake and the point store.

The wire envelope is declared once here and reused by the batch readers, the
streaming ingest and the live path, so that every layer parses a message the
same way.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One purchase line: a product and how many units of it.
ITEM = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

# The event payload; which keys are present depends on the event type.
PAYLOAD = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("items", T.ArrayType(ITEM)),
        T.StructField("total", T.DecimalType(18, 2)),
    ]
)

# The JSON envelope every message carries.
ENVELOPE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("data", PAYLOAD),
    ]
)

# What the parser is given: text fields and the total as the device sent them, whatever their
# type, and a mark that follows each message.
AS_SENT = T.StructType(
    [
        T.StructField("id", T.VariantType()),
        T.StructField("timestamp", T.VariantType()),
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField(f.name, T.VariantType() if f.name in ("event_type", "total") else f.dataType)
                    for f in PAYLOAD
                ]
            ),
        ),
        T.StructField("end", T.BooleanType()),
    ]
)

# Flat raw events: the columns of the raw lake, in order.
RAW_COLUMNS = [
    "id",
    "timestamp",
    "event_type",
    "user_id",
    "product_id",
    "quantity",
    "items",
    "total",
]

RAW = T.StructType(
    [ENVELOPE["id"], ENVELOPE["timestamp"]] + [PAYLOAD[n] for n in RAW_COLUMNS[2:]]
)

# Our lake also keeps the parsed time and a day partition next to the raw columns.
LAKE = T.StructType(
    RAW.fields
    + [T.StructField("ts", T.TimestampType()), T.StructField("day", T.StringType())]
)

# Messages as a broker delivers them (the Kafka source's columns).
LOG = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
    ]
)

# Tag keys of a point, in line-protocol (alphabetical) order.
TAGS = ["event_type", "product_id", "ratio", "stage", "user_id"]

# A series is its layer, measurement and field plus its tags.
SERIES = ["layer", "measurement", "field", "event_type", "product_id", "user_id", "stage", "ratio"]

POINT_COLUMNS = SERIES + ["time", "value", "is_int", "write_seq"]

POINT = T.StructType(
    [T.StructField(n, T.StringType()) for n in SERIES]
    + [
        T.StructField("time", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("is_int", T.BooleanType()),
        T.StructField("write_seq", T.LongType()),
    ]
)

# Event types of the shop, as the devices spell them.
VIEW = "view_product"
ADD = "agregar_carrito"
MODIFY = "modificar_carrito"
REMOVE = "eliminar_carrito"
PURCHASE = "compra"
