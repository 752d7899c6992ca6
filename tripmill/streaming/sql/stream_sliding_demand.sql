WITH windows AS (
    SELECT *,
        time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM trips
)
SELECT window_start, coalesce(zone_lookup.borough, 'Unknown') AS borough,
    count(*) AS trip_count,
    sum(passenger_count)::BIGINT AS total_passengers,
    avg(fare_amount) AS avg_fare
FROM windows LEFT JOIN zone_lookup ON location_id = pu_location_id
GROUP BY 1, 2
