SELECT run_date, raw_rows, clean_rows, clean_rows / greatest(raw_rows, 1) * 100 AS pct_kept,
    trip_rows, zone_hour_rows, daily_rows, 'SUCCESS' AS status
FROM (
    SELECT '2024-04-01' AS run_date,
        (SELECT count(*) FROM raw_trips) AS raw_rows,
        (SELECT count(*) FROM clean) AS clean_rows,
        (SELECT count(*) FROM trips) AS trip_rows,
        (SELECT count(*) FROM zone_hour) AS zone_hour_rows,
        (SELECT count(DISTINCT pickup_date) FROM trips) AS daily_rows
)
