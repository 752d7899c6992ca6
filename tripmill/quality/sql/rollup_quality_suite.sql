WITH days AS (
    SELECT day::DATE AS run_date
    FROM generate_series(DATE '2023-12-18', DATE '2023-12-31', INTERVAL 1 DAY) AS calendar (day)
    UNION SELECT pickup_date FROM stored_zone_hour WHERE pickup_date IS NOT NULL
    UNION SELECT pickup_date FROM stored_daily WHERE pickup_date IS NOT NULL
),
hourly AS (
    SELECT run_date, count(*) FILTER (trip_count <= 0) AS bad, count(DISTINCT pickup_hour) AS hours
    FROM days LEFT JOIN stored_zone_hour ON pickup_date = run_date
    GROUP BY run_date
),
daily AS (
    SELECT run_date, count(pickup_date) AS loads,
        loads - count(*) FILTER (total_revenue > 0 AND NOT isnan(total_revenue)) AS bad
    FROM days LEFT JOIN stored_daily ON pickup_date = run_date
    GROUP BY run_date
)
SELECT run_date, 'trip_count_positive' AS check_name, bad AS observed,
    if(bad = 0, 'passed', 'failed') AS status
FROM hourly
UNION ALL
SELECT run_date, 'hour_coverage', hours, if(hours >= 12, 'passed', 'failed') FROM hourly
UNION ALL
SELECT run_date, 'daily_revenue_positive', bad,
    CASE WHEN loads = 0 THEN 'skipped' WHEN bad = 0 THEN 'passed' ELSE 'failed' END
FROM daily
