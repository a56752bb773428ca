"""Streams: late and repeated messages, restarts on one checkpoint, and a failing sink.

Messages built here are made up for the tests; the failing store is simulated.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pytest

import shopflow.streaming.live as live
from shopflow.operators.views import live_events_by_type
from shopflow.sources.lake import scan_raw_lake
from shopflow.sources.log import stream_log
from shopflow.sources.points import scan_points
from shopflow.streaming import aggregates as agg
from shopflow.streaming.generations import Generations
from shopflow.streaming.ingest import ingest_available
from shopflow.streaming.progress import first_batch
from tests.fixtures import CLEAN, log_frame

# Four deliveries on one day; the last one is an event from hours earlier.
DELIVERIES = [
    [("a", "10:10"), ("b", "10:50")],
    [("c", "13:10")],
    [("d", "14:20"), ("c", "13:10")],
    [("late", "10:20")],
]


def _message(event_id: str, clock: str) -> str:
    return json.dumps({"id": event_id, "timestamp": clock if clock == "9999" else f"2026-02-25T{clock}:00",
                       "data": {"event_type": "view_product", "user_id": 1, "product_id": 1001}})


def _deliver(spark, folder: str, batches) -> None:
    """Each batch arrives just after the latest time that any message so far has on the day."""
    latest = "00:00"
    for batch in batches:
        latest = max(latest, *(clock for _, clock in batch if clock != "9999"), latest)
        frame = log_frame(spark, [_message(e, c) for e, c in batch], f"2026-02-25 {latest}:30")
        frame.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)   # distinct modification times keep the delivery order


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="shopflow-stream-")


def _run_totals(spark, scratch, totals, checkpoint="cp", **options):
    """Bring totals up to date, one file per micro-batch; the query's progress says what state it kept."""
    stream = stream_log(spark, f"{scratch}/log", max_files_per_trigger=1)
    query = agg.start_totals(stream, totals, f"{scratch}/out", f"{scratch}/{checkpoint}", {"availableNow": True}, **options)
    query.awaitTermination()
    return query


def _by_hour(rows):
    return {r.window_end.hour: r.events for r in rows.collect()}


def test_late_messages_update_their_own_hour_without_state(spark, scratch):
    _deliver(spark, f"{scratch}/log", DELIVERIES)
    query = _run_totals(spark, scratch, agg.HOURLY_COUNTS)
    assert _by_hour(agg.read_totals(spark, agg.HOURLY_COUNTS, f"{scratch}/out")) == {11: 3, 14: 2, 15: 1}
    assert len(query.recentProgress) >= len(DELIVERIES) and not any(p["stateOperators"] for p in query.recentProgress)


@pytest.mark.parametrize("name", ["HOURLY_TOTALS", "TOTALS_BY_TYPE", "TOTALS_BY_PRODUCT", "TOTALS_BY_USER"])
def test_totals_over_micro_batches_equal_those_at_rest(spark, scratch, data_dir, name):
    totals = getattr(agg, name)
    log = spark.read.parquet(f"{data_dir}/odd/event_log.parquet")
    log.repartition(5).write.parquet(f"{scratch}/log")
    _run_totals(spark, scratch, totals, batches=2)
    found, expected = agg.read_totals(spark, totals, f"{scratch}/out"), totals.show(totals.of(log))
    assert found.schema.names == expected.schema.names and found.count() == expected.count() > 1
    assert found.exceptAll(expected).count() == 0


def test_a_replayed_micro_batch_counts_once(spark, scratch):
    results = Generations(f"{scratch}/out", agg.HOURLY_COUNTS.add, batches=2)
    for number, batch in [(0, 0), (0, 0), (1, 1), (2, 2), (2, 2), (3, 3)]:
        rows = agg.HOURLY_COUNTS.of(log_frame(spark, [_message(*m) for m in DELIVERIES[batch]]))
        results.write(rows, 1000, number)
    assert _by_hour(agg.read_totals(spark, agg.HOURLY_COUNTS, f"{scratch}/out")) == {11: 3, 14: 2, 15: 1}


def test_a_read_opens_the_newest_generation_only(spark, scratch):
    _deliver(spark, f"{scratch}/log", DELIVERIES)
    _run_totals(spark, scratch, agg.HOURLY_COUNTS, batches=3)
    first = first_batch(spark, f"{scratch}/cp")
    files = Generations(f"{scratch}/out", lambda rows: rows).read(spark).inputFiles()
    assert files and all(f"/from={first + 3}/" in file for file in files)
    # A generation that was begun when the stream stopped, without a complete base, isn't read.
    os.makedirs(f"{scratch}/out/from={first + 6}/base/_temporary")
    assert _by_hour(agg.read_totals(spark, agg.HOURLY_COUNTS, f"{scratch}/out")) == {11: 3, 14: 2, 15: 1}


def test_totals_that_never_ran_are_empty(spark, scratch):
    assert agg.read_totals(spark, agg.TOTALS_BY_TYPE, f"{scratch}/none").columns == ["event_type", "events", "total", "mean_total"]
    assert agg.read_hourly_counts_in_time(spark, f"{scratch}/none").count() == 0


def _in_time(spark, scratch, deliveries, **options):
    _deliver(spark, f"{scratch}/log", deliveries)
    stream = stream_log(spark, f"{scratch}/log", max_files_per_trigger=1)
    agg.start_hourly_counts_in_time(stream, f"{scratch}/out", f"{scratch}/cp", "1 hour", {"availableNow": True}, **options).awaitTermination()
    return _by_hour(agg.read_hourly_counts_in_time(spark, f"{scratch}/out"))


@pytest.mark.parametrize("batches", [2, 100])
def test_watermark_drops_messages_later_than_the_limit(spark, scratch, batches):
    assert _in_time(spark, scratch, DELIVERIES, batches=batches) == {11: 2, 14: 2, 15: 1}


def test_a_message_dated_far_ahead_makes_no_other_late(spark, scratch):
    ahead = [[("a", "10:10")], [("far", "9999")], [("b", "10:20")], [("far", "9999"), ("c", "11:30")]]     # made up for the test
    assert _in_time(spark, scratch, ahead) == {11: 2, 12: 1, 1: 2}


def test_ingest_twice_on_one_checkpoint_writes_each_message_once(spark, scratch):
    log_dir, lake, cp = f"{scratch}/log", f"{scratch}/lake", f"{scratch}/cp"
    _deliver(spark, log_dir, DELIVERIES[:2])
    ingest_available(stream_log(spark, log_dir, max_files_per_trigger=1), lake, cp)
    ingest_available(stream_log(spark, log_dir, max_files_per_trigger=1), lake, cp)
    assert scan_raw_lake(spark, lake).count() == 3
    _deliver(spark, log_dir, DELIVERIES[2:])
    ingest_available(stream_log(spark, log_dir, max_files_per_trigger=1), lake, cp)
    lake_rows = scan_raw_lake(spark, lake)
    assert lake_rows.count() == 6
    assert sorted(r.id for r in lake_rows.collect()) == ["a", "b", "c", "c", "d", "late"]
    days = {r.day for r in lake_rows.select("day").collect()}
    assert days == {"2026-02-25"}


def test_failed_point_write_is_retried_after_restart(spark, scratch, monkeypatch):
    log_dir, store, cp = f"{scratch}/log", f"{scratch}/points", f"{scratch}/cp"
    log_frame(spark, CLEAN).coalesce(1).write.parquet(log_dir)
    real_write = live.write_points
    calls = {"n": 0}

    def flaky(points, path, *where):
        calls["n"] += 1
        if calls["n"] == 1:
            raise OSError("store unavailable")
        real_write(points, path, *where)

    monkeypatch.setattr(live, "write_points", flaky)
    first = live.start_live_points(stream_log(spark, log_dir), store, cp, "2026-03-10",
                                   {"availableNow": True})
    with pytest.raises(Exception):
        first.awaitTermination()
    second = live.start_live_points(stream_log(spark, log_dir), store, cp, "2026-03-10",
                                    {"availableNow": True})
    second.awaitTermination()
    points = scan_points(spark, store, "speed")
    assert points.count() == 2 * len(CLEAN)
    counts = {r.event_type: r.value for r in live_events_by_type(points).collect()}
    assert counts == {"view_product": 4, "compra": 3, "agregar_carrito": 1,
                      "modificar_carrito": 1, "eliminar_carrito": 1}


def test_messages_without_time_get_now(spark):
    # Made-up messages: one without a timestamp and one that is not JSON.
    frame = log_frame(spark, ['{"id":"n1","data":{"event_type":"compra","total":5}}', "{oops"])
    pts = live.live_points(frame, "2026-03-10 00:00:00", 4).collect()
    assert {r.time for r in pts} == {dt.datetime(2026, 3, 10)}
    assert sorted((r.event_type, r.product_id, r.field, r.value) for r in pts) == [
        ("compra", "none", "quantity", 0.0), ("compra", "none", "total", 5.0),
        ("unknown", "none", "quantity", 0.0), ("unknown", "none", "total", 0.0),
    ]
    assert {r.write_seq for r in pts} == {4}


def test_fanout_feeds_points_and_preview_from_one_stream(spark, scratch, capsys):
    log_dir, store = f"{scratch}/log", f"{scratch}/points"
    log_frame(spark, CLEAN).coalesce(1).write.parquet(log_dir)
    queries = live.start_fanout(stream_log(spark, log_dir), store, f"{scratch}/cp", "2026-03-10",
                                preview=True, trigger={"availableNow": True})
    assert len(queries) == 2
    for q in queries:
        q.awaitTermination()
    live.stop_all(queries)
    assert scan_points(spark, store, "speed").count() == 2 * len(CLEAN)


def test_publish_stream_replays_the_lake(spark, scratch):
    from pyspark.sql import functions as F

    from shopflow.plans.publish import publish_stream
    from shopflow.schema import RAW
    from shopflow.sources.log import parse_log

    raw = parse_log(log_frame(spark, CLEAN + ["{oops"]))
    raw.coalesce(1).write.parquet(f"{scratch}/raw")
    stream = spark.readStream.schema(RAW).parquet(f"{scratch}/raw")
    q = publish_stream(stream, f"{scratch}/published", f"{scratch}/cp", trigger={"availableNow": True})
    q.awaitTermination()
    back = parse_log(spark.read.text(f"{scratch}/published").select(F.col("value").cast("binary").alias("value")))
    assert back.count() == raw.count() == len(CLEAN) + 1
    assert back.exceptAll(raw).count() == 0


def test_text_log_round_trip_through_the_ingest(spark, scratch, data_dir):
    from shopflow.plans.publish import publish_events
    from shopflow.schema import RAW_COLUMNS

    raw = spark.read.parquet(f"{data_dir}/odd/shop_events.parquet")
    publish_events(raw, f"{scratch}/log")
    ingest_available(stream_log(spark, f"{scratch}/log", fmt="text"), f"{scratch}/lake", f"{scratch}/cp")
    lake = scan_raw_lake(spark, f"{scratch}/lake").select(*RAW_COLUMNS)
    assert lake.count() == raw.count()
    assert lake.exceptAll(raw).count() == 0 and raw.exceptAll(lake).count() == 0


def test_preview_prints_each_row_in_full(spark):
    import io

    from pyspark.sql import functions as F

    from shopflow.sources.log import parse_log

    rows = parse_log(log_frame(spark, CLEAN)).withColumn("digest", F.lit(1))
    out = io.StringIO()
    passed = list(live.print_rows(7, out)(iter(rows.toArrow().to_batches())))
    lines = out.getvalue().splitlines()
    assert len(lines) == len(CLEAN) == sum(map(len, passed)) and all(ln.startswith("batch 7: {'id': 'e") for ln in lines)
    assert "'items': [{'product_id': 1002, 'quantity': 3}, {'product_id': 1002, 'quantity': 1}" in lines[7]


def test_a_preview_that_shows_nothing_fails(spark, sf001, monkeypatch):
    from shopflow.plans import jobs

    monkeypatch.setattr(live, "print_rows", lambda *args: lambda batches: (b.select(["digest"]).slice(0, 0) for b in batches))
    with pytest.raises(RuntimeError, match="showed 0 rows"):
        jobs.parse_log_preview(spark, sf001)


def test_without_now_messages_get_their_arrival_time(spark):
    # Made-up messages: one without a usable time, delivered at a known broker time.
    frame = log_frame(spark, ['{"id":"n1","timestamp":"nope","data":{"event_type":"compra","total":5}}'],
                      "2026-03-01 08:00:00")
    first = live.live_points(frame, None, 3).collect()
    again = live.live_points(frame, None, 3).collect()
    assert {r.time for r in first} == {dt.datetime(2026, 3, 1, 8, 0)}
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_stream_without_now_uses_broker_arrival(spark, scratch):
    # Made-up log: one unparseable message, stored by the broker at a known time.
    log_dir, store = f"{scratch}/log", f"{scratch}/points"
    log_frame(spark, ["{oops"], "2026-03-02 07:30:00").coalesce(1).write.parquet(log_dir)
    q = live.start_live_points(stream_log(spark, log_dir), store, f"{scratch}/cp", None, {"availableNow": True})
    q.awaitTermination()
    points = scan_points(spark, store, "speed").collect()
    assert len(points) == 2 and {p.time for p in points} == {dt.datetime(2026, 3, 2, 7, 30)}
    assert {(p.event_type, p.product_id) for p in points} == {("unknown", "none")}


def test_a_new_checkpoint_replaces_what_an_older_one_wrote(spark, scratch):
    def run(checkpoint):
        _run_totals(spark, scratch, agg.HOURLY_COUNTS, checkpoint)
        return _by_hour(agg.read_totals(spark, agg.HOURLY_COUNTS, f"{scratch}/out"))

    one = '{"id":"a","timestamp":"2026-02-25T10:00:00"}'     # made up for the test
    for _ in range(2):
        log_frame(spark, [one]).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    assert run("first") == {11: 2}
    log_frame(spark, [one] * 3).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    assert run("second") == {11: 5}
    log_frame(spark, [one]).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    assert run("second") == {11: 6}
