"""Zoneless time helpers.

All stored times are ``timestamp_ntz``. These helpers avoid functions that
pass through the session time zone, so results do not depend on it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def _col(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: "str | _dt.datetime") -> Column:
    """A zoneless timestamp literal from text or a datetime."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def hour_start(c: "str | Column") -> Column:
    """Start of the clock hour holding the timestamp."""
    t = _col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def window_start(c: "str | Column", minutes: int) -> Column:
    """Start of the ``minutes``-wide window of the clock hour holding the timestamp."""
    t = _col(c)
    m = F.floor(F.minute(t) / minutes) * minutes
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), m.cast("int"), F.lit(0))


def iso_weekday(c: "str | Column") -> Column:
    """ISO day of week: 1 = Monday .. 7 = Sunday."""
    return (F.weekday(_col(c)) + 1).cast("int")


def exact_seconds_between(start: "str | Column", end: "str | Column") -> Column:
    """Seconds from ``start`` to ``end`` as decimal(24,6), read as local date-times.

    Subtracting zoneless timestamps gives a day-time interval with no time
    zone involved; ``timestamp_diff`` instead passes through the session
    zone and is off by an hour for times inside a daylight-saving gap.
    """
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(24,6)")


def seconds_between(start: "str | Column", end: "str | Column") -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier), truncated."""
    return exact_seconds_between(start, end).cast("bigint")


def epoch_micros(c: "str | Column") -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zoneless timestamp."""
    return (exact_seconds_between(ts_lit(EPOCH), c) * F.lit(1_000_000)).cast("bigint")


def week_start(c: "str | Column") -> Column:
    """Monday of the ISO week holding the timestamp, as a date."""
    d = F.to_date(_col(c))
    return F.date_sub(d, F.weekday(d))
