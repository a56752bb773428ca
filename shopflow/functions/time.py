"""Event-time parsing and time labels, as JVM-side column expressions.

Devices write ISO 8601 local times without an offset; they are read as UTC.
Accepted, after trimming white space: ``yyyy``, ``yyyy-MM``, ``yyyy-MM-dd``,
or ``yyyy-MM-dd`` followed by ``T`` or a space and ``HH:mm``, ``HH:mm:ss`` or
``HH:mm:ss`` with 1 to 6 fraction digits. Missing parts are zero. Anything
else, including impossible calendar times, is no time at all (NULL).

Spark's string-to-timestamp cast also accepts single-digit fields, zone
suffixes and dangling separators, so the shape is checked first and the cast
then validates the calendar.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shapes of an event time; year 0000 is not a calendar year.
TIME_SHAPE = (
    r"^\s*(?!0000)[0-9]{4}"
    r"(-[0-9]{2}(-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?)?)?\s*$"
)

DAY_FORMAT = "yyyy-MM-dd"
HOUR_FORMAT = "yyyy-MM-dd HH:00:00"


def event_time(text: Column | str) -> Column:
    """Parse an event-time string to a timestamp, or NULL when it is not one."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(TIME_SHAPE), F.try_to_timestamp(c))


def day_label(ts: Column | str) -> Column:
    return F.date_format(ts, DAY_FORMAT)


def hour_label(ts: Column | str) -> Column:
    return F.date_format(ts, HOUR_FORMAT)


def day_start(label: Column | str) -> Column:
    """The timestamp at which a ``yyyy-MM-dd`` label's day begins."""
    return F.to_timestamp(label, DAY_FORMAT)


def hour_start(label: Column | str) -> Column:
    """The timestamp at which a ``yyyy-MM-dd HH:00:00`` label's hour begins."""
    return F.to_timestamp(label, "yyyy-MM-dd HH:mm:ss")


def as_text(value: str | datetime | date) -> str:
    """A time parameter as UTC text; naive datetimes are taken as UTC."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, date):
        return value.strftime("%Y-%m-%d 00:00:00")
    return str(value)


def time_lit(value: str | datetime | date | Column | None) -> Column | None:
    """A time parameter as a timestamp literal (UTC session), or None."""
    if value is None or isinstance(value, Column):
        return value
    return F.to_timestamp(F.lit(as_text(value)))


def whole_units(value: str | datetime | date | Column, unit: str) -> Column:
    """A time parameter that must be the start of an ``hour`` or ``day``; columns aren't checked."""
    if not isinstance(value, Column):
        time = datetime.fromisoformat(as_text(value))
        if time.minute or time.second or time.microsecond or (unit == "day" and time.hour):
            raise ValueError(f"{value} is not the start of a UTC {unit}")
    return time_lit(value)


def in_range(ts: Column | str, start=None, stop=None) -> Column:
    """``start <= ts < stop``; a missing bound is open."""
    c = F.col(ts) if isinstance(ts, str) else ts
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= time_lit(start))
    if stop is not None:
        cond = cond & (c < time_lit(stop))
    return cond
