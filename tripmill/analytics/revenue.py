"""Revenue reports: unit fares, tips, subtotals and trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.numbers import nan_to_null, sum_skipping_nan
from tripmill.functions.wallclock import DAYS_PER_WEEK, month_start
from tripmill.operators.zones import with_zone

DISTANCE_BANDS_MILES = (0, 1, 2, 5, 10, 20)


def compare_fares_and_tips(
    trips: DataFrame, bands: Sequence[int] = DISTANCE_BANDS_MILES
) -> DataFrame:
    """Compute unit fares and tip metrics per payment type and distance band, treating NaN as null.

    `avg_tip_pct` is an unweighted mean over trips; `pooled_tip_pct` is weighted by fare.
    """
    distance = F.col("trip_distance")
    fare = F.col("fare_amount")
    tip = nan_to_null("tip_amount")
    band = F.coalesce(
        *(F.when(distance >= start, start) for start in sorted(bands, reverse=True))
    )
    has_tip_pct = tip.isNotNull() & (fare > 0)
    ratio_cols = ("fare_per_mile", "fare_per_minute", "tip_pct")
    return trips.groupBy("payment_type", band.alias("band_from_miles")).agg(
        F.count("*").alias("trip_count"),
        F.count_if(tip > 0).alias("tipped_trips"),
        *(F.avg(nan_to_null(name)).alias(f"avg_{name}") for name in ratio_cols),
        (
            F.sum(F.when(has_tip_pct, tip)) / F.sum(F.when(has_tip_pct, fare)) * 100
        ).alias("pooled_tip_pct"),
    )


def build_revenue_cube(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate revenue by month, pickup borough and payment type, with all subtotals.

    `summed_over` is the grouping ID, a bitmask of the rolled-up dimensions (month = 4,
    borough = 2, payment type = 1) that distinguishes subtotals from actual nulls. The cube runs
    on rows pre-aggregated at the finest grain, so trips are aggregated once, not eight times.
    """
    dimensions = ("month_start", "borough", "payment_type")
    amount_cols = {
        "fares": "fare_amount",
        "tips": "tip_amount",
        "tolls": "tolls_amount",
        "total_revenue": "total_amount",
    }
    measures = ("trip_count", *amount_cols)
    return (
        with_zone(trips, zones, "pu_location_id", borough="borough")
        .withColumn("month_start", month_start("pickup_date"))
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("trip_count"),
            *(
                sum_skipping_nan(source_col).alias(name)
                for name, source_col in amount_cols.items()
            ),
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("summed_over"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select("summed_over", *dimensions, *measures)
    )


def compute_daily_trends(trips: DataFrame) -> DataFrame:
    """Compute daily trips and revenue with 7-day average, week-over-week and month-to-date metrics.

    Lookbacks use calendar days, so each daily row is exploded to its own date and the next seven.
    """
    lag_days = F.col("age")
    trip_count = F.col("trips")
    month_to_date_window = Window.partitionBy(month_start("pickup_date")).orderBy(
        "pickup_date"
    )
    current_count, week_ago_count = (
        F.max(F.when(lag_days == days, trip_count)) for days in (0, DAYS_PER_WEEK)
    )
    return (
        trips.groupBy("pickup_date")
        .agg(
            F.count("*").alias("trips"),
            sum_skipping_nan("total_amount").alias("revenue"),
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK))))
        .groupBy(F.date_add("pickup_date", lag_days).alias("pickup_date"))
        .agg(
            current_count.alias("total_trips"),
            F.max(F.when(lag_days == 0, F.col("revenue"))).alias("total_revenue"),
            (F.sum(F.when(lag_days < DAYS_PER_WEEK, trip_count)) / DAYS_PER_WEEK).alias(
                "avg_trips_7d"
            ),
            (current_count / week_ago_count).alias("week_ratio"),
        )
        .filter(F.isnotnull("total_trips"))
        .withColumn(
            "month_to_date_revenue", F.sum("total_revenue").over(month_to_date_window)
        )
    )
