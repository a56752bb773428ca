"""Visits, product funnels and copies on small made-up events, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

from shopflow.operators.events import dedup_events, timed_events
from shopflow.operators.journeys import product_funnel, user_sessions
from shopflow.schema import RAW
from shopflow.sources.log import rejected_messages
from tests.fixtures import log_frame


def event(kind, time="2026-02-25T10:00:00", user=1, product=None, items=None, total=None, id="e"):
    return (id, time, kind, user, product, None, items, total)


def test_an_event_exactly_one_gap_later_still_belongs_to_the_visit(spark):
    rows = [
        event("agregar_carrito", "2026-02-25T23:40:00"),
        event("view_product", "2026-02-26T00:10:00"),
        event("view_product", "2026-02-26T00:40:00.000001"),
        event("view_product", "2026-02-25T23:40:00", user=None),
    ]
    found = user_sessions(timed_events(spark.createDataFrame(rows, RAW))).orderBy("session_start").collect()
    assert [(r.events, r.adds, r.orders, r.revenue, r.abandoned) for r in found] == [
        (2, 1, 0, None, True), (1, 0, 0, None, False),
    ]
    assert found[0].session_end - found[0].session_start == dt.timedelta(minutes=30)


def test_a_repeated_line_is_one_order_with_all_units(spark):
    rows = [
        event("view_product", product=1),
        event("view_product", product=1),
        event("modificar_carrito", product=2),
        event("eliminar_carrito", product=4),
        event("compra", product=9, items=[(1, 2), (3, None), (1, 3), (None, 5), None]),
        event("compra", items=None),
        event("compra", items=[]),
    ]
    found = product_funnel(timed_events(spark.createDataFrame(rows, RAW))).orderBy("product_id").collect()
    assert [tuple(r) for r in found] == [(1, 2, 0, 1, 5, 0.5), (2, 0, 1, 0, 0, 0.0), (3, 0, 0, 1, 0, 0.0)]


def test_only_whole_copies_with_an_id_are_removed(spark):
    rows = [
        event("compra", items=[]), event("compra", items=[]), event("compra", items=None),
        event("compra ", items=[]), event("compra", id=None), event("compra", id=None),
    ]
    once = dedup_events(spark.createDataFrame(rows, RAW))
    assert once.count() == 5
    assert dedup_events(once).count() == 5


def test_rejected_messages_name_the_first_reason(spark):
    lines = [
        '{"id":"a","timestamp":"2026-02-25"}', "[1]", '{"id":"b"', '{"id":"c"} {}', '{"id":"d"}',
        '{"timestamp":20260225}', '{"timestamp":""}', '{"timestamp":"2026-02-30"}',
    ]
    found = {r.offset: r.reason for r in rejected_messages(log_frame(spark, lines)).collect()}
    assert found == {1: "malformed", 2: "malformed", 3: "malformed", 4: "no_time", 5: "no_time",
                     6: "bad_time", 7: "bad_time"}
