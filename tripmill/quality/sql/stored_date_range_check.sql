WITH dates AS (
    SELECT 'stored_trips' AS table_name, pickup_date FROM stored_trips
    UNION ALL SELECT 'stored_zone_hour', pickup_date FROM stored_zone_hour
    UNION ALL SELECT 'stored_daily', pickup_date FROM stored_daily
    UNION ALL SELECT unnest(['stored_trips', 'stored_zone_hour', 'stored_daily']), NULL
),
counts AS (
    SELECT table_name, count(pickup_date) AS checked_rows,
        count(*) FILTER (pickup_date < '2023-12-18') AS early_rows,
        count(*) FILTER (pickup_date > '2023-12-31') AS late_rows,
        count(DISTINCT stray) AS stray_dates,
        min(stray) AS first_stray_date, max(stray) AS last_stray_date,
        stray_dates = 0 AS passed
    FROM (
        SELECT *, if(pickup_date BETWEEN '2023-12-18' AND '2023-12-31', NULL, pickup_date) AS stray
        FROM dates
    )
    GROUP BY table_name
)
SELECT *, bool_and(passed) OVER () AS run_passed FROM counts
