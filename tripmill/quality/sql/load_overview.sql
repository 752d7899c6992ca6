SELECT 'stored_trips' AS table_name, true AS table_exists, count(*) > 0 AS has_rows,
    count(*) AS row_count, count(*) - count(pickup_date) AS undated_rows,
    min(pickup_date) AS first_date, max(pickup_date) AS last_date,
    min(pickup_datetime) AS earliest_trip, max(pickup_datetime) AS latest_trip
FROM stored_trips
UNION ALL
SELECT 'stored_zone_hour', true, count(*) > 0, count(*), count(*) - count(pickup_date),
    min(pickup_date), max(pickup_date), NULL, NULL
FROM stored_zone_hour
UNION ALL
SELECT 'stored_daily', true, count(*) > 0, count(*), count(*) - count(pickup_date),
    min(pickup_date), max(pickup_date), NULL, NULL
FROM stored_daily
