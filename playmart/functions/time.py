"""Epoch conversions and calendar parts, all independent of the session zone.

Log times are epoch milliseconds in UTC. Wall-clock timestamps are built by
adding the offset to the NTZ epoch, so no session time-zone setting can shift
them; instants (``timestamp``) take their calendar parts from the same NTZ
value, which makes those parts UTC parts as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.util import as_col

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Weekday numbering conventions used by the different loaders.
MONDAY_0 = "monday0"   # Monday = 0 .. Sunday = 6
SUNDAY_0 = "sunday0"   # Sunday = 0 .. Saturday = 6
SUNDAY_1 = "sunday1"   # Sunday = 1 .. Saturday = 7


def epoch_ms_to_ntz(ts) -> Column:
    """Milliseconds after the epoch as a wall-clock timestamp, fraction kept."""
    return F.timestamp_add("MILLISECOND", as_col(ts), F.expr(EPOCH_NTZ))


def epoch_s_to_ntz(ts) -> Column:
    """Whole seconds (milliseconds floored) as a wall-clock timestamp."""
    return F.timestamp_add("SECOND", F.floor(as_col(ts) / 1000), F.expr(EPOCH_NTZ))


def epoch_s_to_instant(ts) -> Column:
    """Whole seconds (milliseconds floored) as an instant; NULL stays NULL."""
    return F.timestamp_seconds(F.floor(as_col(ts) / 1000))


def utc_date(ts) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.to_date(epoch_ms_to_ntz(ts))


def weekday_number(t, convention: str) -> Column:
    t = as_col(t)
    if convention == MONDAY_0:
        return F.weekday(t)
    if convention == SUNDAY_0:
        return F.dayofweek(t) - 1
    if convention == SUNDAY_1:
        return F.dayofweek(t)
    raise ValueError(f"unknown weekday convention {convention!r}")


def calendar_parts(t, convention: str) -> list[Column]:
    """hour, day, ISO week, month, calendar year and weekday of a timestamp.

    The ISO week is paired with the calendar year, so the last days of
    December can report week 1 of the year that is ending.
    """
    t = as_col(t)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        weekday_number(t, convention).alias("weekday"),
    ]


def week_start(t) -> Column:
    """The Monday that starts the ISO week of a timestamp, as a date."""
    d = F.to_date(as_col(t))
    return F.date_sub(d, F.weekday(d))
