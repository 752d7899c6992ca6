"""Forecast hourly pickups per zone from citywide and zone-level weekly seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.dates import DateRange
from tripmill.functions.wallclock import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    at_hour,
    iso_weekday,
)
from tripmill.operators.relational import align_totals_by_key
from tripmill.operators.rollups import count_zone_hours
from tripmill.scratch import materialize

# Smoothing prior: a zone's own seasonality gets half weight for an hour in which citywide
# seasonality predicts this many pickups over the whole history.
_PRIOR_PICKUPS = 5

_WEEK_CELL = ["location_id", "iso_weekday", "pickup_hour"]


def _explode_range(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def fit_weekly_demand(
    zone_hours: DataFrame, zones: DataFrame, history: DateRange
) -> DataFrame:
    """Compute `forecast_trips` and a flat `baseline_trips` per zone in `zones`, weekday and hour.

    Takes a zone-hour rollup. The forecast is the product of the zone's hourly mean, the citywide
    factor for that hour of the week, and the zone's own factor for that hour on workdays or
    weekends. Hours without pickups count as zero.
    """
    observed_counts = zone_hours.filter(history.contains("pickup_date")).select(
        F.col("pu_location_id").alias("location_id"),
        iso_weekday("pickup_date").alias("iso_weekday"),
        "pickup_hour",
        "trip_count",
    )
    grid = (
        zones.select("location_id", F.lit(1).alias("listed"))
        .withColumn("iso_weekday", _explode_range(1, DAYS_PER_WEEK))
        .withColumn("pickup_hour", _explode_range(0, HOURS_PER_DAY - 1))
    )
    zone_window = Window.partitionBy("location_id")
    day_type_hour_window = Window.partitionBy(
        "location_id", F.col("iso_weekday") >= 6, "pickup_hour"
    )
    num_hours = history.days * HOURS_PER_DAY
    num_dates = history.weekday_count(F.col("iso_weekday"))
    pickups = F.col("trip_count")
    city_pickups = F.col("city")
    expected = F.col("expected")
    city_factor = F.try_divide(
        F.try_divide(city_pickups, num_dates),
        F.sum(city_pickups).over(zone_window) / num_hours,
    )
    zone_factor = (F.sum(pickups).over(day_type_hour_window) + _PRIOR_PICKUPS) / (
        F.sum(expected * num_dates).over(day_type_hour_window) + _PRIOR_PICKUPS
    )
    return (
        align_totals_by_key(_WEEK_CELL, [grid, observed_counts])
        .filter("listed > 0")
        .withColumn(
            "city",
            F.sum(pickups).over(Window.partitionBy("iso_weekday", "pickup_hour")),
        )
        .withColumn("baseline_trips", F.sum(pickups).over(zone_window) / num_hours)
        .withColumn(
            "expected", F.col("baseline_trips") * F.coalesce(city_factor, F.lit(1.0))
        )
        .select(
            *_WEEK_CELL,
            "baseline_trips",
            (expected * zone_factor).alias("forecast_trips"),
        )
    )


def forecast_demand(
    trips: DataFrame, zones: DataFrame, history: DateRange, horizon: DateRange
) -> DataFrame:
    """Fit on `history`; return hourly forecast and actual pickups for `zones` over `horizon`."""
    in_date_ranges = history.contains("pickup_date") | horizon.contains("pickup_date")
    zone_hours = materialize(count_zone_hours(trips.filter(in_date_ranges)), "demand")
    actuals = zone_hours.filter(horizon.contains("pickup_date")).withColumnRenamed(
        "pu_location_id", "location_id"
    )
    horizon_dates = F.sequence(F.lit(horizon.first), F.lit(horizon.last))
    matching_dates = F.filter(
        horizon_dates, lambda day: iso_weekday(day) == F.col("iso_weekday")
    )
    return (
        fit_weekly_demand(zone_hours, zones, history)
        .withColumn("pickup_date", F.explode(matching_dates))
        .join(actuals, ["location_id", "pickup_date", "pickup_hour"], "left")
        .select(
            "location_id",
            at_hour("pickup_date", "pickup_hour").alias("hour_start"),
            F.coalesce("trip_count", F.lit(0)).alias("actual_trips"),
            "baseline_trips",
            "forecast_trips",
        )
    )
