"""The zone-hour and daily rollups that every load maintains.

Averages are unweighted means of per-trip values (means of ratios, not ratios of sums). Nulls
are ignored, while NaN propagates to the sum or mean so that invalid amounts stay visible.

Trips are pre-aggregated into totals containing only sums and counts. These are additive and can
be re-aggregated to a coarser grain, so a job that needs both rollups scans its trips once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.frames import cached
from tripmill.functions.columns import ColumnOrName
from tripmill.functions.numbers import floor_div
from tripmill.schema import DAILY_KEY, ZONE_HOUR_KEY

_AVERAGED_COLUMNS = (
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
    "tip_amount",
    "tip_pct",
    "speed_mph",
)

# Total name -> SQL aggregate over trips.
_TOTALS = {
    "trips": "count(*)",
    "passengers": "sum(passenger_count)",
    "revenue": "sum(total_amount)",
    "at_airports": "count_if(is_airport_trip)",
    **{f"{name}_sum": f"sum({name})" for name in _AVERAGED_COLUMNS},
    **{f"{name}_count": f"count({name})" for name in _AVERAGED_COLUMNS},
}


def _mean_expr(name: str) -> str:
    return f"try_divide({name}_sum, {name}_count)"


# Measure name -> SQL expression over totals, in column order. The daily table has no avg_tip.
_MEASURES = {
    "total_passengers": "passengers",
    "avg_distance_miles": _mean_expr("trip_distance"),
    "avg_duration_minutes": _mean_expr("trip_duration_minutes"),
    "avg_fare": _mean_expr("fare_amount"),
    "avg_tip": _mean_expr("tip_amount"),
    "avg_tip_pct": _mean_expr("tip_pct"),
    "total_revenue": "revenue",
    "avg_speed_mph": _mean_expr("speed_mph"),
    "airport_trips": "at_airports",
}

# A bitmap of five 64-bit words covers all of the city's zone IDs.
_WORD_BITS = 64
_BITMAP_WORDS = 5


class Rollups(NamedTuple):
    """The zone-hour and daily rollups, and the zone-hour totals both are derived from."""

    zone_hour: DataFrame
    daily: DataFrame
    totals: DataFrame


def roll_up_zone_hours(trips: DataFrame, run_date: date | None = None) -> DataFrame:
    """Aggregate by pickup date, zone and hour, adding `run_date` as `report_date` if given."""
    return zone_hour_rows(zone_hour_totals(trips), run_date)


def roll_up_days(
    trips: DataFrame, run_date: date | None = None, exact_zones: bool = False
) -> DataFrame:
    """Aggregate by pickup date, adding `run_date` as `metric_date` if given.

    `active_pickup_zones` is a HyperLogLog++ estimate with a standard error of at most 5%, or
    an exact distinct count if `exact_zones` is set.
    """
    zone_day_totals = _aggregate(trips, [*DAILY_KEY, "pu_location_id"], _TOTALS)
    return daily_rows(zone_day_totals, run_date, exact_zones)


@contextmanager
def both_rollups(trips: DataFrame, run_date: date | None = None) -> Iterator[Rollups]:
    """Yield both rollups from one scan of `trips`, caching their totals until the context exits."""
    with cached(zone_hour_totals(trips)) as totals:
        yield Rollups(
            zone_hour_rows(totals, run_date), daily_rows(totals, run_date), totals
        )


def count_zone_hours(trips: DataFrame) -> DataFrame:
    """Return the zone-hour rollup with `trip_count` as its only measure."""
    return _aggregate(trips, ZONE_HOUR_KEY, {"trip_count": "count(*)"})


def zone_hour_totals(trips: DataFrame) -> DataFrame:
    """Compute totals per zone-hour, including an exact distinct count of `destinations`.

    `count(DISTINCT ...)` would shuffle one row per destination, which is nearly one per trip.
    Instead, each destination sets one bit in a bitmap that is aggregated map-side. IDs outside
    the bitmap's range go into additional bitmaps in separate rows, so every ID is counted.
    """
    word_index = f"pmod(do_location_id, {_WORD_BITS * _BITMAP_WORDS}) div {_WORD_BITS}"
    bit_mask = f"shiftleft(1L, int(pmod(do_location_id, {_WORD_BITS})))"
    bit_count_expr = " + ".join(
        f"bit_count(bit_or(if({word_index} = {i}, {bit_mask}, 0)))"
        for i in range(_BITMAP_WORDS)
    )
    bitmap_index = floor_div(
        F.col("do_location_id").cast("bigint"), _WORD_BITS * _BITMAP_WORDS
    )
    per_bitmap = _aggregate(
        trips,
        [*ZONE_HOUR_KEY, bitmap_index],
        {**_TOTALS, "destinations": bit_count_expr},
    )
    return _aggregate(per_bitmap, ZONE_HOUR_KEY, _sum_exprs(*_TOTALS, "destinations"))


def zone_hour_rows(totals: DataFrame, run_date: date | None) -> DataFrame:
    """Build the zone-hour rollup from pre-aggregated totals."""
    measures = {
        "trip_count": "trips",
        **_MEASURES,
        "unique_destinations": "destinations",
    }
    return _select(
        totals, ZONE_HOUR_KEY, measures | _run_date_exprs("report_date", run_date)
    )


def daily_rows(
    totals: DataFrame, run_date: date | None, exact_zones: bool = False
) -> DataFrame:
    """Build the daily rollup from totals grouped by at least date and pickup zone."""
    zone_count_sql = (
        "count(DISTINCT {})" if exact_zones else "approx_count_distinct({}, 0.05)"
    )
    daily_totals = _aggregate(
        totals,
        DAILY_KEY,
        {**_sum_exprs(*_TOTALS), "zones": zone_count_sql.format("pu_location_id")},
    )
    measures = {"total_trips": "trips", **_MEASURES, "active_pickup_zones": "zones"}
    del measures["avg_tip"]
    return _select(
        daily_totals, DAILY_KEY, measures | _run_date_exprs("metric_date", run_date)
    )


def _sum_exprs(*columns: str) -> dict[str, str]:
    return {name: f"sum({name})" for name in columns}


def _run_date_exprs(column: str, run_date: date | None) -> dict[str, str]:
    return {column: f"'{run_date.isoformat()}'"} if run_date else {}


def _aggregate(
    df: DataFrame, group_cols: Sequence[ColumnOrName], exprs: Mapping[str, str]
) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in exprs.items())
    )


def _select(
    df: DataFrame, key_cols: Sequence[str], exprs: Mapping[str, str]
) -> DataFrame:
    return df.selectExpr(
        *key_cols, *(f"{expr} AS {name}" for name, expr in exprs.items())
    )
