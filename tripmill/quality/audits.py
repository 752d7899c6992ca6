"""Audit cleaned trips for invalid codes, fare outliers, mismatched totals and reversals.

The code, fare and reversal audits report only a small fraction of the trips. They accept input
with duplicates and deduplicate after filtering to avoid shuffling the remaining trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.dates import DateRange
from tripmill.functions.columns import added, all_of, any_of, alias_columns
from tripmill.functions.numbers import cents, sum_or_zero, sum_skipping_nan
from tripmill.operators.metrics import deduplicate_trips
from tripmill.operators.quantiles import exact_quantiles
from tripmill.operators.relational import (
    broadcast_if_small,
    null_safe_join,
    align_totals_by_key,
)
from tripmill.schema import CHARGE_COLUMNS, ROUTE, TRIP_IDENTITY, TRIP_TIMES, ZONE_RANGE
from tripmill.scratch import materialize

# Inclusive (min, max) range of valid values for each code column.
CODE_DOMAINS = {
    "vendor_id": (1, 2),
    "payment_type": (1, 6),
    "pu_location_id": ZONE_RANGE,
    "do_location_id": ZONE_RANGE,
}

LARGEST_USABLE_AMOUNT = 1_000_000


def find_domain_violations(trips: DataFrame, expected_dates: DateRange) -> DataFrame:
    """Return each out-of-range code or pickup date with its trip count and first and last pickup."""
    domains = {
        **CODE_DOMAINS,
        "pickup_date": (expected_dates.first, expected_dates.last),
    }
    out_of_range = {
        name: ~F.col(name).between(*bounds) for name, bounds in domains.items()
    }
    bad_values = {
        name: F.when(condition, F.col(name).cast("string"))
        for name, condition in out_of_range.items()
    }
    return (
        deduplicate_trips(trips.filter(any_of(out_of_range.values())))
        .select("pickup_datetime", *alias_columns(bad_values))
        .unpivot("pickup_datetime", None, "column_name", "bad_value")
        .filter(F.isnotnull("bad_value"))
        .groupBy("column_name", "bad_value")
        .agg(
            F.count("*").alias("trip_count"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )


def find_fare_outliers(
    trips: DataFrame,
    min_group_size: int = 20,
    iqr_multiplier: int = 3,
    min_iqr_cents: int = 100,
) -> DataFrame:
    """Return trips whose fare is an outlier for their rate code and distance in whole miles.

    An outlier lies more than `iqr_multiplier` times the interquartile range (IQR) below Q1 or
    above Q3. Flat fares have an IQR of zero, so the IQR is floored at `min_iqr_cents`.
    """
    group_keys = ["rate_code_id", "whole_miles"]
    derived_columns = {
        "whole_miles": F.floor("trip_distance").cast("int"),
        "fare_cents": cents("fare_amount"),
    }
    quartiles = exact_quantiles(
        deduplicate_trips(trips).withColumns(derived_columns),
        group_keys,
        "fare_cents",
        {"q1_cents": 25, "q3_cents": 75},
    )
    quartiles = quartiles.filter(F.col("value_count") >= min_group_size)
    quartiles = broadcast_if_small(materialize(quartiles, "fare-quartiles"))

    fare = F.col("fare_cents")
    q1 = F.col("q1_cents")
    q3 = F.col("q3_cents")
    margin = F.greatest(q3 - q1, F.lit(min_iqr_cents)) * iqr_multiplier
    side = F.when(fare < q1 - margin, "low").when(fare > q3 + margin, "high")
    trips_with_quartiles = null_safe_join(
        trips.withColumns(derived_columns), quartiles, group_keys, "inner"
    )
    outliers = deduplicate_trips(
        trips_with_quartiles.withColumn("side", side).filter(F.isnotnull("side"))
    )
    return outliers.select(
        *TRIP_TIMES, *ROUTE, *group_keys, "fare_amount", "q1_cents", "q3_cents", "side"
    )


def audit_totals(trips: DataFrame) -> DataFrame:
    """Count trips whose total is above or below the sum of their charges, per vendor and date.

    Amounts are compared in whole cents and null charges count as 0. Trips with a NaN or
    implausibly large amount are counted as `unusable`. `trips` must already be deduplicated.
    """
    total, *charges = [
        F.coalesce(name, F.lit(0.0)) for name in ("total_amount", *CHARGE_COLUMNS)
    ]
    is_usable = all_of(
        F.abs(amount) <= LARGEST_USABLE_AMOUNT for amount in (total, *charges)
    )
    gap_cents = F.when(is_usable, cents(total) - added(map(cents, charges)))
    return (
        trips.withColumn("gap", gap_cents)
        .groupBy("vendor_id", "pickup_date")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(F.isnull("gap")).alias("unusable"),
            F.count_if(F.col("gap") > 0).alias("total_above"),
            F.count_if(F.col("gap") < 0).alias("total_below"),
            sum_or_zero("gap").alias("net_gap_cents"),
        )
    )


def match_reversals(records: DataFrame, trips: DataFrame) -> DataFrame:
    """Match normalized records with a negative fare to the trips that they cancel.

    Cleaning drops the reversal but keeps the trip, so `matched_revenue` is revenue that the
    rollups overstate. Unmatched reversals are listed with zeros.
    """
    join_keys = [*TRIP_IDENTITY, "fare_amount"]
    fare = F.col("fare_amount")
    reversals = (
        records.filter(fare < 0)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("reversal_rows"))
    )
    reversals = materialize(reversals.withColumn("fare_amount", -fare), "reversals")
    cancelled_trips = deduplicate_trips(
        null_safe_join(trips, broadcast_if_small(reversals), join_keys, "left_semi")
    )
    matches = cancelled_trips.groupBy(*join_keys).agg(
        F.count("*").alias("matched_trips"),
        sum_skipping_nan("total_amount").alias("matched_revenue"),
    )
    output_keys = ["vendor_id", *TRIP_TIMES, *ROUTE, "fare_amount"]
    return align_totals_by_key(output_keys, [reversals, matches]).withColumn(
        "fare_amount", -fare
    )
