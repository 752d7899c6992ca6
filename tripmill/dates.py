"""Run date parsing, date ranges and date filters for jobs."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.errors import InvalidDateError
from tripmill.functions.wallclock import DAYS_PER_WEEK, HOURS_PER_DAY

EPOCH = date(1970, 1, 1)

_ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def parse_run_date(value: str | date | None) -> date:
    """Parse a strict `YYYY-MM-DD` run date, defaulting to today in UTC if `value` is empty."""
    if not value:
        return datetime.now(timezone.utc).date()
    date_str = str(value)
    if not _ISO_DATE.fullmatch(date_str):
        raise InvalidDateError(f"{date_str!r} is not a date of the form YYYY-MM-DD")
    try:
        return date.fromisoformat(date_str)
    except ValueError as error:
        raise InvalidDateError(f"{date_str!r} is not a calendar date") from error


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of calendar dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise InvalidDateError(
                f"the period ends ({self.last}) before it starts ({self.first})"
            )

    @classmethod
    def of(
        cls, first: str | date | None = None, last: str | date | None = None
    ) -> DateRange:
        """Create a range. `first` defaults to today in UTC and `last` defaults to `first`."""
        start = parse_run_date(first)
        return cls(start, parse_run_date(last) if last else start)

    @property
    def days(self) -> int:
        """The number of days in the range."""
        return (self.last - self.first).days + 1

    @property
    def start_second(self) -> int:
        """Midnight at the start of the range, in wall-clock seconds since the epoch."""
        return int((self.first - EPOCH).total_seconds())

    def dates(self) -> list[date]:
        """Return the dates in the range in ascending order."""
        return [self.first + timedelta(days=offset) for offset in range(self.days)]

    def contains(self, column: str) -> Column:
        """Check whether a date column is within the range. Supports partition pruning."""
        return F.col(column).between(F.lit(self.first), F.lit(self.last))

    def contains_time(self, column: str) -> Column:
        """Check whether a `timestamp_ntz` column is within the range."""
        start = F.lit(self.first).cast("timestamp_ntz")
        end = F.date_add(F.lit(self.last), 1).cast("timestamp_ntz")
        return (F.col(column) >= start) & (F.col(column) < end)

    def weekday_count(self, iso_weekday: Column) -> Column:
        """Count the dates in the range that fall on an ISO weekday (Monday is 1)."""
        days_until_first = F.pmod(iso_weekday - self.first.isoweekday(), DAYS_PER_WEEK)
        return F.ceil((self.days - days_until_first) / DAYS_PER_WEEK)

    def calendar(self, spark: SparkSession, column: str) -> DataFrame:
        """Build a date spine with one row per date in the range."""
        offsets = spark.range(0, self.days, 1, 1)
        return offsets.select(
            F.date_add(F.lit(self.first), F.col("id").cast("int")).alias(column)
        )


@dataclass(frozen=True)
class EpochHours:
    """A set of hourly buckets, each stored as hours since the epoch."""

    numbers: frozenset[int]

    @classmethod
    def of(cls, hours: Iterable[tuple[date, int]]) -> EpochHours:
        """Create a set from (date, hour of day) pairs."""
        return cls(
            frozenset((day - EPOCH).days * HOURS_PER_DAY + hour for day, hour in hours)
        )

    @classmethod
    def of_dates(cls, dates: Iterable[date]) -> EpochHours:
        """Create a set covering every hour of the given dates."""
        return cls.of((day, hour) for day in dates for hour in range(HOURS_PER_DAY))

    @property
    def dates(self) -> list[date]:
        """The sorted distinct dates of these hours, excluding any that `date` cannot represent."""
        ordinals = {EPOCH.toordinal() + hour // HOURS_PER_DAY for hour in self.numbers}
        return [
            date.fromordinal(n)
            for n in sorted(ordinals)
            if 1 <= n <= date.max.toordinal()
        ]

    def with_adjacent(self, offset: int) -> EpochHours:
        """Return the union of these hours and the same hours shifted by `offset`."""
        return EpochHours(self.numbers | {hour + offset for hour in self.numbers})

    def contains(
        self, date_expr: str = "pickup_date", hour_expr: str = "pickup_hour"
    ) -> Column:
        """Check whether the date and hour SQL expressions match an hour in this set.

        The separate hour-of-day predicate lets Spark prune the scan.
        """
        if not self.numbers:
            return F.lit(False)
        hours_of_day = ", ".join(
            map(str, sorted({hour % HOURS_PER_DAY for hour in self.numbers}))
        )
        epoch_hours = ", ".join(map(str, sorted(self.numbers)))
        epoch_hour_expr = f"unix_date({date_expr}) * {HOURS_PER_DAY} + {hour_expr}"
        return F.expr(
            f"{hour_expr} IN ({hours_of_day}) AND {epoch_hour_expr} IN ({epoch_hours})"
        )


def count_per_date(
    df: DataFrame, column: str = "pickup_date"
) -> dict[date | None, int]:
    """Count rows per date. Safe to collect, as the number of dates bounds the result size."""
    return dict(df.groupBy(column).count().collect())


def distinct_dates(df: DataFrame, column: str = "pickup_date") -> list[date | None]:
    """Return the distinct dates in `df`."""
    return list(count_per_date(df, column))


def is_in_dates(dates: Iterable[date | None], column: str = "pickup_date") -> Column:
    """Check whether a date column matches one of `dates`. Supports partition pruning."""
    dates = set(dates)
    literals = [f"DATE '{day}'" for day in sorted(dates - {None})]
    predicate = (
        F.expr(f"{column} IN ({', '.join(literals)})") if literals else F.lit(False)
    )
    return predicate | F.isnull(column) if None in dates else predicate
