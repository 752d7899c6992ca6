WITH flags AS (
    SELECT pickup_datetime::DATE AS run_date,
        row_number() OVER (
            PARTITION BY pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
                fare_amount
        ) = 2 AS duplicate_groups,
        pickup_datetime IS NULL AS null_pickup_datetime,
        dropoff_datetime IS NULL AS null_dropoff_datetime,
        fare_amount IS NULL AS null_fare_amount,
        total_amount IS NULL AS null_total_amount,
        pu_location_id IS NULL AS null_pu_location_id,
        do_location_id IS NULL AS null_do_location_id,
        dropoff_datetime <= pickup_datetime AS dropoff_not_after_pickup,
        fare_amount < 0 AS negative_fare,
        passenger_count NOT BETWEEN 1 AND 6 AS passengers_out_of_range,
        trip_distance < 0 AS negative_distance,
        total_amount < fare_amount AS total_below_fare,
        least(pu_location_id, do_location_id) < 1
            OR greatest(pu_location_id, do_location_id) > 265 AS zone_out_of_range,
        trip_duration_minutes <= 0 AS duration_not_positive,
        speed_mph > 200 AS speed_above_200,
        tip_pct < 0 AS negative_tip_pct
    FROM stored_trips
    WHERE pickup_datetime IS NOT NULL
),
counts AS (
    SELECT run_date, sum(coalesce(COLUMNS(* EXCLUDE (run_date)), false)::INTEGER)::BIGINT
    FROM flags
    GROUP BY run_date
)
SELECT *, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (run_date)) INTO NAME check_name VALUE violations)
