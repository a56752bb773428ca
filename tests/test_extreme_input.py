"""Messages, points and totals at the edges of what is valid. All input is made up."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from shopflow.functions.lineproto import line_text, with_value_text
from shopflow.operators.unified import allocated_lines, top_products_by_revenue
from shopflow.plans import jobs
from shopflow.schema import POINT, POINT_COLUMNS
from shopflow.sources.log import parse_log
from shopflow.sources.points import compact_points, scan_points, write_points


@pytest.mark.parametrize(
    "message",
    ['{"id":"c"} junk', '{"id":"a"}{"id":"b"}', "{'id':'a'}", '{"id":"a"}],[{"id":"b"}', '["a"]', '{"id":"a"', "5", ""],
)
def test_text_that_is_not_one_object_gives_nulls(spark, message):
    row = parse_log(spark.createDataFrame([(message,)], "value string")).first()
    assert not any(row.asDict().values())


@pytest.mark.parametrize(
    ("message", "field", "expected"),
    [
        ('{"id":5,"timestamp":"t"}', "id", None),
        ('{"id":"5","timestamp":"t"}', "id", "5"),
        ('{"id":true,"timestamp":"t"}', "id", None),
        ('{"timestamp":"t","data":{"event_type":{"a":1}}}', "event_type", None),
        ('{"timestamp":"t","data":{"total":"12.5"}}', "total", None),
        ('{"timestamp":"t","data":{"total":12.5}}', "total", Decimal("12.50")),
    ],
)
def test_wrongly_typed_field_is_null_and_its_siblings_stay(spark, message, field, expected):
    row = parse_log(spark.createDataFrame([(message,)], "value string")).first()
    assert (row[field], row["timestamp"]) == (expected, "t")


def test_far_future_point_is_exported(spark):
    point = dict.fromkeys(POINT_COLUMNS) | {
        "layer": "batch", "measurement": "aov", "field": "aov", "time": datetime(9999, 1, 1), "value": 1.0,
        "is_int": False, "write_seq": 1,
    }
    points = spark.createDataFrame([tuple(point[f.name] for f in POINT)], POINT)
    line = with_value_text(points, "value_text").select(line_text().alias("line")).first().line
    assert line.endswith(" 253370764800000000000")


@pytest.mark.parametrize(
    ("total", "cents"), [("9999999999999999.99", [499999999999999999, 500000000000000000]), ("-0.05", [-2, -3])]
)
def test_totals_are_split_exactly(spark, total, cents):
    schema = "total decimal(18,2), items array<struct<product_id: bigint, quantity: int>>"
    orders = spark.createDataFrame([(Decimal(total), [(1, 1), (2, 1)])], schema)
    assert [r.cents for r in allocated_lines(orders).orderBy("product_id").collect()] == cents


def test_points_written_after_compaction_under_an_old_sequence_are_read(spark, tmp_path):
    store = str(tmp_path / "store")

    def write(measurement: str, seq: int) -> None:
        point = dict.fromkeys(POINT_COLUMNS) | {
            "layer": "batch", "measurement": measurement, "field": "x", "time": datetime(2026, 1, 1), "value": 1.0,
            "is_int": False, "write_seq": seq,
        }
        write_points(spark.createDataFrame([tuple(point[f.name] for f in POINT)], POINT), store, "batch", measurement)

    write("aov", 5)
    assert compact_points(spark, store) == -1       # a writer could still be busy
    write("top_users", 5)
    assert compact_points(spark, store) == 0
    write("funnel_counts", 4)
    assert {r.measurement for r in scan_points(spark, store).collect()} == {"aov", "top_users", "funnel_counts"}


def test_compaction_lowers_the_file_count_and_time_ranges_open_only_their_days(spark, tmp_path):
    store = str(tmp_path / "store")
    for seq in range(6):
        hours = spark.range(72).selectExpr(
            "'speed' layer", "'sales' measurement", "'total' field", "timestamp'2026-01-01' + make_interval(0, 0, 0, 0, id) time",
            f"double({10 - seq}) value", "false is_int", f"{seq}L write_seq",
            *(f"string(null) {tag}" for tag in ("event_type", "product_id", "user_id", "stage", "ratio")),
        )
        write_points(hours, store, "speed", "sales")
    assert len(scan_points(spark, store).inputFiles()) == 18
    compact_points(spark, store, writing=False)
    assert len(scan_points(spark, store).inputFiles()) == 3
    assert {r.value for r in scan_points(spark, store).collect()} == {5.0}

    one_day = scan_points(spark, store, "speed", start="2026-01-02 05:00:00", stop="2026-01-02 07:00:00")
    assert sorted({r.time.hour for r in one_day.collect()}) == [5, 6] and one_day.count() == 2
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "day" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_a_cutoff_within_an_hour_or_day_is_refused(spark, sf0001):
    with pytest.raises(ValueError, match="start of a UTC hour"):
        jobs.unified_events_hourly(spark, sf0001, cutoff="2026-02-25 10:30:00")
    with pytest.raises(ValueError, match="start of a UTC day"):
        jobs.unified_revenue_daily(spark, sf0001, cutoff_day="2026-02-25 10:00:00")


def test_revenue_beyond_a_long_of_cents_is_summed(spark):
    order = {"event_type": "compra", "ts": datetime(2026, 1, 1), "total": Decimal("9999999999999999.99"), "items": [(1, 1)]}
    schema = "event_type string, ts timestamp, total decimal(18,2), items array<struct<product_id: bigint, quantity: int>>"
    live = spark.createDataFrame([tuple(order.values())] * 11, schema)
    assert [r.revenue for r in top_products_by_revenue(live).collect()] == [float(11 * order["total"])]
