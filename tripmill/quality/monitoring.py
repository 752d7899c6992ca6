"""Monitor the feed for outages, distribution drift and demand spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripmill.dates import DateRange
from tripmill.functions.columns import explode_rows
from tripmill.functions.wallclock import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    at_hour,
    month_start,
)
from tripmill.schema import ZONE_HOUR_KEY

# Feature name -> SQL expression that assigns a trip to a category.
DRIFT_FEATURES = {
    "pickup_hour": "pickup_hour",
    "payment_type": "payment_type",
    "passenger_count": "passenger_count",
    "pu_location_id": "pu_location_id",
    "whole_miles": "floor(trip_distance)",
    "whole_fare": "floor(fare_amount)",
}


def find_outages(trips: DataFrame, period: DateRange) -> DataFrame:
    """Return each interval of consecutive hours in `period` in which a vendor has no pickups.

    Duplicate trips do not affect the result. Hours are indexed from the start of the period.
    Each vendor gets a sentinel active hour just before and just after the period, so every
    outage is a gap between active hours.
    """
    start_date = F.lit(period.first)
    start_sentinel = F.lit(-1)
    end_sentinel = F.lit(period.days * HOURS_PER_DAY)
    hour_index = F.datediff("pickup_date", start_date) * HOURS_PER_DAY + F.col(
        "pickup_hour"
    )
    active_hours = (
        trips.filter(F.isnotnull("vendor_id"))
        .select(
            "vendor_id",
            F.least(F.greatest(hour_index, start_sentinel), end_sentinel).alias("hour"),
        )
        .distinct()
        .withColumn("hour", F.explode(F.array(start_sentinel, "hour", end_sentinel)))
    )
    next_active_hour = F.lead("hour").over(
        Window.partitionBy("vendor_id").orderBy("hour")
    )
    gaps = active_hours.select(
        "vendor_id", (F.col("hour") + 1).alias("start"), next_active_hour.alias("end")
    )
    return gaps.filter(F.col("end") > F.col("start")).select(
        "vendor_id",
        at_hour(start_date, "start").alias("gap_start"),
        at_hour(start_date, "end").alias("gap_end"),
        (F.col("end") - F.col("start")).alias("empty_hours"),
    )


def measure_drift(trips: DataFrame) -> DataFrame:
    """Compute each feature's month-over-month drift as total variation distance, from 0 to 1."""
    features = [F.expr(f"{sql} AS {name}") for name, sql in DRIFT_FEATURES.items()]
    month = F.col("month_start")
    trip_count = F.col("count")
    shares = (
        trips.select(month_start("pickup_date").alias("month_start"), *features)
        .unpivot("month_start", None, "feature", "category")
        .groupBy("month_start", "feature", "category")
        .count()
        .withColumn(
            "share",
            trip_count / F.sum(trip_count).over(Window.partitionBy(month, "feature")),
        )
    )
    # Emit each category twice: once for its own month's comparison and once for the next month's.
    share = F.col("share")
    next_month = F.add_months(month, 1)
    comparison_rows = explode_rows(
        [
            {"month_start": month, "now": trip_count, "before": 0, "shift": share},
            {
                "month_start": next_month,
                "now": 0,
                "before": trip_count,
                "shift": -share,
            },
        ]
    )
    return (
        shares.select("feature", "category", comparison_rows)
        .groupBy("month_start", "feature", "category")
        .agg(*(F.sum(name).alias(name) for name in ("now", "before", "shift")))
        .groupBy("month_start", "feature")
        .agg(
            F.sum("now").alias("trip_count"),
            F.sum("before").alias("previous_count"),
            F.least(F.sum(F.abs("shift")) / 2, F.lit(1.0)).alias("drift"),
        )
        .filter("trip_count > 0 AND previous_count > 0")
    )


def find_demand_spikes(
    zone_hours: DataFrame,
    lookback_weeks: int = 4,
    min_factor: float = 3,
    min_excess: float = 5,
) -> DataFrame:
    """Return zone-hours whose trip count far exceeds the trailing average for that weekday and hour.

    `zone_hours` should be a materialized zone-hour rollup because it is read twice. A date is
    evaluated only if the same weekday has trips in some zone in each of the previous
    `lookback_weeks` weeks, so neither the start of the data nor a missing day causes false spikes.
    """
    epoch_day = F.unix_date(F.col("pickup_date"))

    def build_lookback_window(*partition_keys: str) -> WindowSpec:
        weekday_window = Window.partitionBy(
            *partition_keys, F.weekday("pickup_date")
        ).orderBy(epoch_day)
        return weekday_window.rangeBetween(
            -lookback_weeks * DAYS_PER_WEEK, -DAYS_PER_WEEK
        )

    eligible_dates = (
        zone_hours.select("pickup_date")
        .distinct()
        .withColumn("known_weeks", F.count("*").over(build_lookback_window()))
        .filter(F.col("known_weeks") == lookback_weeks)
    )
    lookback_total = F.sum("trip_count").over(
        build_lookback_window("pu_location_id", "pickup_hour")
    )
    trip_count = F.col("trip_count")
    baseline = F.col("baseline")
    return (
        zone_hours.withColumn(
            "baseline", F.coalesce(lookback_total, F.lit(0)) / lookback_weeks
        )
        .withColumn("excess", trip_count - baseline)
        .filter((trip_count >= baseline * min_factor) & (F.col("excess") >= min_excess))
        .join(eligible_dates, "pickup_date", "left_semi")
        .select(*ZONE_HOUR_KEY, "trip_count", "baseline", "excess")
    )
