WITH ends AS (
    SELECT pu_location_id AS airport_zone, 'from' AS direction, pickup_datetime AS moment, *
    FROM trips
    UNION ALL
    SELECT do_location_id, 'to', dropoff_datetime, * FROM trips
),
with_hour_size AS (
    SELECT *,
        count(*) OVER (PARTITION BY airport_zone, direction, date_trunc('hour', moment)) AS in_hour
    FROM ends
    WHERE airport_zone IN (1, 132, 138)
)
SELECT airport_zone, direction, moment::DATE AS service_date,
    count(*) AS trip_count,
    sum(passenger_count)::BIGINT AS total_passengers,
    avg(fare_amount) AS avg_fare,
    avg(trip_duration_minutes) AS avg_duration_minutes,
    first(hour(moment) ORDER BY in_hour DESC, moment)::INTEGER AS peak_hour
FROM with_hour_size
GROUP BY ALL
