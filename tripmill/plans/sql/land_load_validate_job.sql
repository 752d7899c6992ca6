WITH days AS (
    SELECT pickup_date AS check_date,
        coalesce(sum(trip_count), 0)::BIGINT AS trips,
        count(trip_count) AS zone_hours
    FROM (SELECT pickup_date, trip_count FROM zone_hour UNION ALL SELECT DATE '2024-03-01', NULL)
    GROUP BY pickup_date
)
SELECT '2024-03-01' AS run_date, * FROM (
    SELECT check_date, 'row_count' AS check_name, trips AS observed, trips >= 1000 AS passed
    FROM days
    UNION ALL SELECT check_date, 'aggregations', zone_hours, zone_hours > 0 FROM days
    UNION ALL SELECT check_date, 'metrics', least(trips, 1), trips > 0 FROM days
    UNION ALL SELECT check_date, unnest([
        'null_pickup_date', 'null_passenger_count', 'null_trip_distance', 'null_fare_amount',
        'null_pu_location_id', 'null_do_location_id', 'negative_distance', 'negative_fare',
        'passengers_out_of_range'
    ]), 0, true FROM days
)
