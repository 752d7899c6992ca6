WITH checked AS (
    SELECT *, pickup_datetime::DATE AS trip_date,
        (floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime))) / 60 AS minutes
    FROM stored_trips
    WHERE minutes IS NOT NULL AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
        AND isfinite(trip_distance) AND isfinite(fare_amount) AND isfinite(tip_amount)
),
pairs (trip_date, column_name, found, expected) AS (
    SELECT trip_date, 'trip_duration_minutes', trip_duration_minutes, minutes FROM checked
    UNION ALL SELECT trip_date, 'speed_mph', speed_mph,
        if(minutes > 0, trip_distance / (minutes / 60), NULL) FROM checked
    UNION ALL SELECT trip_date, 'fare_per_mile', fare_per_mile,
        if(trip_distance > 0, fare_amount / trip_distance, NULL) FROM checked
    UNION ALL SELECT trip_date, 'tip_pct', tip_pct,
        if(fare_amount > 0, tip_amount / fare_amount * 100, 0) FROM checked
    UNION ALL SELECT trip_date, 'is_airport_trip', is_airport_trip::DOUBLE,
        (pu_location_id IN (1, 132, 138) OR do_location_id IN (1, 132, 138))::DOUBLE FROM checked
    UNION ALL SELECT trip_date, 'pickup_hour', pickup_hour, hour(pickup_datetime) FROM checked
    UNION ALL SELECT trip_date, 'pickup_date', epoch(pickup_date), epoch(trip_date) FROM checked
)
SELECT trip_date, column_name, count(*) AS checked_rows,
    count(*) FILTER (
        (found IS NULL) <> (expected IS NULL) OR isnan(found) OR abs(found - expected) > 0.000001
    ) AS mismatches
FROM pairs
GROUP BY ALL
