"""Column expressions shared by the operators: time parsing, tags and text."""

from shopflow.functions.time import (
    day_label,
    day_start,
    event_time,
    hour_label,
    hour_start,
    in_range,
    time_lit,
)
from shopflow.functions.values import cents, exact_sum_double, id_tag, safe_ratio

__all__ = [
    "cents",
    "day_label",
    "day_start",
    "event_time",
    "exact_sum_double",
    "hour_label",
    "hour_start",
    "id_tag",
    "in_range",
    "safe_ratio",
    "time_lit",
]
