"""Event-time shapes, permissive JSON parsing and the publish round trip."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopflow.functions.time import event_time
from shopflow.plans.publish import encode_events
from shopflow.schema import RAW
from shopflow.sources.log import parse_log
from tests.fixtures import CLEAN, DIRTY, log_frame

ACCEPTED = {
    "2026": dt.datetime(2026, 1, 1),
    "2026-02": dt.datetime(2026, 2, 1),
    "2026-02-25": dt.datetime(2026, 2, 25),
    "2026-02-25T10:05": dt.datetime(2026, 2, 25, 10, 5),
    "2026-02-25 10:05:07": dt.datetime(2026, 2, 25, 10, 5, 7),
    "2026-02-25T10:05:07.1": dt.datetime(2026, 2, 25, 10, 5, 7, 100000),
    "2026-02-25T10:05:07.123456": dt.datetime(2026, 2, 25, 10, 5, 7, 123456),
    "  2026-02-25T10:05:07 ": dt.datetime(2026, 2, 25, 10, 5, 7),
    "\t2024-02-29 23:59:59.999999\n": dt.datetime(2024, 2, 29, 23, 59, 59, 999999),
}

REJECTED = [
    None, "", "nope", "N/A", "ayer", "25/02/2026 10:05", "2026-02-30", "2026-13-01T00:00:00",
    "2026-02-25T24:00:00", "2026-02-25T10:05:60", "2026-2-5", "2026-02-25T10",
    "2026-02-25T10:05:07Z", "2026-02-25T10:05:07.1234567", "2026-02-25T10:05:07.", "+2026-02-25",
    "12026-02-25", "0000-01-01", "2026-02-25T", "2025-02-29",
]


def test_event_time_shapes(spark):
    cases = list(ACCEPTED.items()) + [(s, None) for s in REJECTED]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    got = df.select("s", event_time("s").alias("t")).collect()
    assert [(r.s, r.t) for r in got] == cases


def test_permissive_parse(spark):
    rows = parse_log(log_frame(spark, DIRTY)).collect()
    assert all(v is None for v in rows[0])                       # not JSON at all
    assert rows[1].timestamp == "nope" and rows[1].user_id == 1  # bad time kept as text
    assert rows[2].items is None and float(rows[2].total) == 10.0
    assert rows[3].items == [] and rows[3].total is None
    assert rows[4].id == "x5" and rows[4].event_type is None     # no payload
    assert rows[5].user_id is None and rows[5].product_id == 1001  # mistyped user only


def test_parse_keeps_unicode_and_drops_unknown_keys(spark):
    # Made-up messages: a note with emoji and a newline, an unknown key, a truncated object.
    lines = [
        '{"id":"u1","timestamp":"2026-02-25","data":{"event_type":"compra ","note":"caf\\u00e9 \\ud83d\\ude00\\n","user_id":7,"total":19.995}}',
        '{"id":"u2","timestamp":"2026-02-25","data":{"event_type":"View_Product","product_id":1001,"quantity":2.5}}',
        '{"id":"u3","timestamp":"2026-02',
    ]
    rows = parse_log(log_frame(spark, lines)).collect()
    assert rows[0].event_type == "compra " and rows[0].user_id == 7
    assert str(rows[0].total) == "20.00"                         # rounded to cents
    assert rows[1].event_type == "View_Product" and rows[1].quantity is None
    assert all(v is None for v in rows[2])


def test_publish_round_trip(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/shop_events.parquet")
    encoded = encode_events(raw)
    back = parse_log(encoded.select(F.col("value").cast("binary").alias("value")))
    assert raw.count() == back.count()
    assert raw.exceptAll(back).count() == 0 and back.exceptAll(raw).count() == 0


def test_publish_leaves_out_nulls(spark):
    raw = spark.createDataFrame(
        [("a", "2026-02-25", "compra", 1, None, None, [(1001, 2), (None, 1)], None),
         (None, None, None, None, None, None, None, None)],
        RAW,
    )
    values = [r.value for r in encode_events(raw).collect()]
    assert values[0] == (
        '{"id":"a","timestamp":"2026-02-25","data":{"event_type":"compra","user_id":1,'
        '"items":[{"product_id":1001,"quantity":2},{"quantity":1}]}}'
    )
    assert values[1] == '{"data":{}}'


@pytest.mark.parametrize("line", CLEAN)
def test_clean_lines_survive_encoding(spark, line):
    raw = parse_log(log_frame(spark, [line]))
    again = parse_log(encode_events(raw).select(F.col("value").cast("binary").alias("value")))
    assert raw.collect() == again.collect()


def test_truncated_after_whole_fields_is_all_null(spark):
    # Made-up message cut off after two complete fields.
    lines = ['{"id": "t1", "timestamp": "2026-02-26T17:15:26", "data": {"',
             '{"id": "t2", "timestamp": "2026-02-26T17:15:26"',
             '{"id": "t3", "timestamp": "2026-02-26T17:15:26", "data": {}}']
    rows = parse_log(log_frame(spark, lines)).collect()
    assert all(v is None for v in rows[0]) and all(v is None for v in rows[1])
    assert rows[2].id == "t3"


def test_read_log_at_rest_from_either_folder_transport(spark, tmp_path):
    from shopflow.plans.publish import publish_events
    from shopflow.sources.log import read_log

    raw = parse_log(log_frame(spark, CLEAN + DIRTY))
    publish_events(raw, str(tmp_path / "text"))
    log_frame(spark, CLEAN + DIRTY).write.parquet(str(tmp_path / "broker"))
    for fmt in ("text", "parquet"):
        back = parse_log(read_log(spark, str(tmp_path / ("text" if fmt == "text" else "broker")), fmt))
        assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0, fmt


def test_repeated_keys_escaped_keys_and_wrong_types(spark):
    # Made-up messages, each with the id, type, user and total that it should give.
    cases = {
        '{"id":"12","timestamp":"t","x":1,"x":2}': ("12", None, None, None),
        '{"id":"a","x":{"y":1,"y":2},"id":"b"}': ("b", None, None, None),
        '{"id":"a","data":{"\\u0074otal":"5","user_id":1}}': ("a", None, 1, None),
        '{"id":"a","data":{"\\u0074otal":5,"event_type":"compra"}}': ("a", "compra", None, 5),
        '{"id":7,"data":{"event_type":true,"total":true,"user_id":1}}': (None, None, 1, None),
        '{"id":{"a":1,"a":2},"data":{"user_id":1,"total":1e2}}': (None, None, 1, 100),
        '{"id":"true","data":{"event_type":"[1]","user_id":"1"}}': ("true", "[1]", None, None),
        '{"id":"a","end":5}': ("a", None, None, None),
    }
    broken = ['{"id":"a"} x', '{"id":"a"}{"id":"b"}', '{"id":"a"},{"id":"b"}', '{"id":"a"},0]', '{"id":"a"},{}]', '[{"id":"a"}]', '{"id":NaN}', "{'id':'a'}", "", "null"]
    rows = parse_log(log_frame(spark, [*cases, *broken])).collect()
    assert [(r.id, r.event_type, r.user_id, r.total) for r in rows[: len(cases)]] == list(cases.values())
    assert all(v is None for r in rows[len(cases) :] for v in r)
