WITH days AS (
    SELECT day::DATE AS pickup_date
    FROM generate_series(DATE '2023-12-18', DATE '2023-12-31', INTERVAL 1 DAY) AS calendar (day)
    UNION SELECT pickup_date FROM stored_trips
    UNION SELECT pickup_date FROM stored_zone_hour
    UNION SELECT pickup_date FROM stored_daily
),
checks AS (
    SELECT pickup_date, unnest([
        'row_count', 'aggregations', 'metrics', 'null_pickup_date', 'null_passenger_count',
        'null_trip_distance', 'null_fare_amount', 'null_pu_location_id', 'null_do_location_id',
        'negative_distance', 'negative_fare', 'passengers_out_of_range'
    ]) AS check_name
    FROM days
    WHERE pickup_date IS NOT NULL
),
hits AS (
    SELECT pickup_date, unnest([
        'row_count',
        if(passenger_count IS NULL, 'null_passenger_count', NULL),
        if(trip_distance IS NULL, 'null_trip_distance', NULL),
        if(fare_amount IS NULL, 'null_fare_amount', NULL),
        if(pu_location_id IS NULL, 'null_pu_location_id', NULL),
        if(do_location_id IS NULL, 'null_do_location_id', NULL),
        if(trip_distance < 0, 'negative_distance', NULL),
        if(fare_amount < 0, 'negative_fare', NULL),
        if(passenger_count NOT BETWEEN 1 AND 6, 'passengers_out_of_range', NULL)
    ]) AS hit
    FROM stored_trips
    UNION ALL SELECT pickup_date, 'aggregations' FROM stored_zone_hour
    UNION ALL SELECT pickup_date, 'metrics' FROM stored_daily
),
outcomes AS (
    SELECT checks.pickup_date AS run_date, check_name, count(hit) AS observed,
        CASE
            WHEN check_name = 'row_count' THEN observed >= 1000
            WHEN check_name IN ('aggregations', 'metrics') THEN observed > 0
            ELSE observed = 0
        END AS passed
    FROM checks LEFT JOIN hits ON hits.pickup_date = checks.pickup_date AND hit = check_name
    GROUP BY 1, 2
)
SELECT *, bool_and(passed) OVER (PARTITION BY run_date) AS run_passed FROM outcomes
