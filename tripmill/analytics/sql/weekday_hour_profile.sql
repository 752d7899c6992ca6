WITH cells AS (
    SELECT DISTINCT pu_location_id, isodow(pickup_date)::INTEGER AS iso_weekday, pickup_hour
    FROM zone_hour
    WHERE pickup_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
),
calendar AS (
    SELECT day::DATE AS pickup_date, isodow(day)::INTEGER AS iso_weekday
    FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) AS days (day)
)
SELECT pu_location_id, iso_weekday, pickup_hour,
    avg(coalesce(trip_count, 0)) AS mean_trips,
    stddev_pop(coalesce(trip_count, 0)) AS stddev_trips,
    max(trip_count) AS max_trips,
    count(trip_count)::INTEGER AS active_days
FROM cells
JOIN calendar USING (iso_weekday)
LEFT JOIN zone_hour USING (pickup_date, pu_location_id, pickup_hour)
GROUP BY ALL
