"""Arithmetic on wall-clock timestamps (`timestamp_ntz`), independent of the session time zone.

`date_trunc`, `timestampdiff` and casts to `timestamp` apply the session time zone and shift
timestamps that fall in a daylight-saving gap, so the jobs use these helpers instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_micros(ts_expr: str) -> Column:
    """Convert a wall-clock timestamp to microseconds since the epoch."""
    return F.expr(f"({ts_expr} - {_EPOCH}) div INTERVAL '0.000001' SECOND")


def epoch_seconds(ts_expr: str) -> Column:
    """Convert a wall-clock timestamp to whole seconds since the epoch, rounding down.

    `unix_timestamp` alone would round fractional seconds up for timestamps before 1970.
    """
    rounds_up = (
        f"{ts_expr} < {_EPOCH} AND extract(SECOND FROM {ts_expr}) > second({ts_expr})"
    )
    return F.expr(f"unix_timestamp({ts_expr}) - if({rounds_up}, 1, 0)")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert seconds since the epoch to a wall-clock timestamp."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '1' SECOND") * as_column(seconds)


def at_hour(day: ColumnOrName, hour: ColumnOrName) -> Column:
    """Return the wall-clock timestamp `hour` hours after the start of `day`."""
    return F.timestamp_add("HOUR", hour, as_column(day).cast("timestamp_ntz"))


def date_of(timestamp: ColumnOrName) -> Column:
    """Extract the date from a wall-clock timestamp."""
    return as_column(timestamp).cast("date")


def week_start(day: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the Monday that starts its week."""
    return F.trunc(date_of(day), "week")


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_of(day), "month")


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return iso_weekday(day) >= 6
