"""Column expressions checked against plain-Python versions of the same rules on generated input.

The generated times and numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from shopflow.functions.time import event_time
from shopflow.plans.export import line_protocol
from shopflow.schema import POINT

SHAPE = re.compile(
    r"[0-9]{4}(-[0-9]{2}(-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?)?)?"
)


def python_event_time(text):
    """The accepted event-time shapes, parsed with the standard library."""
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\x0c\r")
    if not SHAPE.fullmatch(t) or t.startswith("0000"):
        return None
    parts = re.split(r"[-T :.]", t)
    year, month, day = int(parts[0]), 1, 1
    if len(parts) > 1:
        month = int(parts[1])
    if len(parts) > 2:
        day = int(parts[2])
    hour = int(parts[3]) if len(parts) > 3 else 0
    minute = int(parts[4]) if len(parts) > 4 else 0
    second = int(parts[5]) if len(parts) > 5 else 0
    micro = int(parts[6].ljust(6, "0")) if len(parts) > 6 else 0
    try:
        return dt.datetime(year, month, day, hour, minute, second, micro)
    except ValueError:
        return None


digits = st.text("0123456789", min_size=1, max_size=3)
pieces = st.lists(st.one_of(digits, st.sampled_from(["-", ":", "T", " ", ".", "Z", "\t", "x", "+"])),
                  max_size=12)


@st.composite
def time_texts(draw):
    kind = draw(st.integers(0, 2))
    if kind == 0:
        return "".join(draw(pieces))
    y = draw(st.integers(0, 2100))
    mo, d, h, mi, s = (draw(st.integers(0, 61)) for _ in range(5))
    frac = draw(st.text("0123456789", min_size=1, max_size=7))
    full = f"{y:04d}-{mo:02d}-{d:02d}{draw(st.sampled_from(['T', ' ']))}{h:02d}:{mi:02d}:{s:02d}.{frac}"
    cut = draw(st.sampled_from([4, 7, 10, 16, 19, len(full)]))
    pad = draw(st.sampled_from(["", " ", "\t", "\n "]))
    return pad + full[:cut] + draw(st.sampled_from(["", " ", "Z", "0"]))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(time_texts(), min_size=1, max_size=60))
def test_event_time_matches_python_rules(spark, texts):
    # Compared as text: Python cannot turn every early-year timestamp into a datetime.
    got = spark.createDataFrame([(t,) for t in texts], "s string").select(
        F.date_format(event_time("s"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")
    ).collect()

    def text(d):
        if d is None:
            return None
        return (f"{d.year:04d}-{d.month:02d}-{d.day:02d} "
                f"{d.hour:02d}:{d.minute:02d}:{d.second:02d}.{d.microsecond:06d}")

    assert [r.t for r in got] == [text(python_event_time(t)) for t in texts]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=60))
def test_float_text_reads_back_exactly(spark, values):
    t = dt.datetime(2026, 1, 1)
    rows = [("batch", "m", "f", None, None, None, None, None, t, v, False, 1) for v in values]
    lines = [r.line for r in line_protocol(spark.createDataFrame(rows, POINT)).collect()]
    for v, line in zip(values, lines):
        text = line.split(" ")[1].split("=", 1)[1]
        assert float(text) == v and math.copysign(1, float(text)) == math.copysign(1, v)
        if v == 0 or abs(v) >= 2.2250738585072014e-308:     # normal doubles: exactly repr's text
            assert text == repr(v)
