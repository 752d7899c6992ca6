WITH days AS (
    SELECT pickup_date, run_stamp, count(*) AS trips, sum(total_amount) AS revenue
    FROM replaced_trips
    GROUP BY ALL
),
hours AS (
    SELECT pickup_date,
        count(*) AS zone_hour_rows,
        sum(trip_count)::BIGINT AS zone_hour_trips,
        count(*) FILTER (report_date = '2024-04-08') AS refreshed_rows
    FROM upserted_zone_hour
    GROUP BY ALL
)
SELECT pickup_date, trips AS trip_rows, zone_hour_rows, zone_hour_trips, refreshed_rows,
    trips AS total_trips, revenue AS total_revenue, run_stamp AS metric_date
FROM days JOIN hours USING (pickup_date)
