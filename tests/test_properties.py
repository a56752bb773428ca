"""Laws that hold for any input: totals agree across grains, shares add up, layers merge cleanly.

Generated orders and events are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopflow.operators import events as ev
from shopflow.operators import metrics as m
from shopflow.operators import unified as un
from shopflow.plans import jobs
from shopflow.schema import RAW
from shopflow.sources.log import parse_log
from tests.fixtures import CLEAN, DIRTY, log_frame


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_day_hour_and_type_counts_agree(spark, odd):
    days = jobs.events_per_day(spark, odd).agg(F.sum("eventos_por_dia")).first()[0]
    hours = jobs.events_per_hour(spark, odd).agg(F.sum("eventos_por_hora")).first()[0]
    types = jobs.events_by_type(spark, odd).agg(F.sum("total_eventos")).first()[0]
    assert days == hours == types == jobs.timed_events(spark, odd).count()


def test_daily_and_hourly_revenue_agree(spark, odd):
    daily = jobs.revenue_per_day(spark, odd).agg(F.sum("revenue_dia"), F.sum("num_orders")).first()
    hourly = jobs.revenue_per_hour(spark, odd).agg(F.sum("revenue_hora"), F.sum("num_orders")).first()
    assert daily[0] == pytest.approx(hourly[0]) and daily[1] == hourly[1]


def test_rollup_gives_the_same_metrics(spark, odd):
    measures = m.event_measures(ev.timed_events(spark.read.parquet(f"{odd}/shop_events.parquet")))
    rollup = m.event_rollup(measures)
    for fn in (m.events_by_type, m.revenue_per_hour, m.aov, m.avg_items_per_order, m.funnel_ratios,
               m.top_viewed_products, m.view_counts_per_hour):
        a, b = fn(measures), fn(rollup)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, fn.__name__


def test_allocated_shares_add_up_to_each_order(spark, odd):
    orders = ev.timed_events(parse_log(spark.read.parquet(f"{odd}/event_log.parquet")))
    orders = ev.events_of_type(orders, "compra")
    assert un.allocated_lines(orders).count() > 0
    allocated = un.allocated_lines(orders).agg(F.sum("cents")).first()[0]
    expected = orders.where(
        F.col("total").isNotNull()
        & (F.aggregate("items", F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x.quantity, F.lit(0))) != 0)
    ).agg(F.sum(F.col("total") * 100)).first()[0]
    assert allocated == int(expected)


@st.composite
def orders(draw):
    items = draw(st.lists(st.tuples(st.integers(1001, 1005), st.one_of(st.none(), st.integers(0, 5))),
                          max_size=6))
    cents = draw(st.integers(0, 10**7))
    return items, cents


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(orders(), min_size=1, max_size=8))
def test_shares_add_up_for_any_order(spark, drawn):
    rows = [(f"o{i}", "2026-02-25", "compra", 1, None, None, items, Decimal(c) / 100)
            for i, (items, c) in enumerate(drawn)]
    frame = spark.createDataFrame(rows, RAW)
    shares = un.allocated_lines(frame).agg(F.sum("cents")).first()[0] or 0
    expected = sum(c for items, c in drawn if sum(q or 0 for _, q in items) != 0)
    assert shares == expected


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(0, 72))
def test_merged_layers_do_not_depend_on_the_cutoff(spark, hours):
    events = ev.timed_events(parse_log(log_frame(spark, CLEAN + DIRTY)))
    cutoff = dt.datetime(2026, 2, 24) + dt.timedelta(hours=hours)
    merged = un.unified_events_hourly(events, events, cutoff)
    counts = {r.hour: r.events for r in merged.collect()}
    batch_only = {r.hour: r.events for r in un.unified_events_hourly(events, events.limit(0), "2100-01-01").collect()}
    assert counts == batch_only
    by_type = {r.event_type: r.total for r in un.unified_events_by_type(events, events, cutoff).collect()}
    assert by_type == {r.event_type: r.total_eventos for r in m.events_by_type(m.event_measures(events)).collect()}
    revenue = {r.hour: r.revenue for r in un.unified_revenue_hourly(events, events, cutoff).collect()}
    assert sum(v or 0 for v in revenue.values()) == pytest.approx(230.5)
