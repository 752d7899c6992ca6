SELECT at_time,
    count(pickup_datetime) AS active_trips,
    coalesce(sum(passenger_count), 0)::BIGINT AS active_passengers,
    count(*) FILTER (is_airport_trip) AS active_airport_trips
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 15 MINUTE) AS steps (at_time)
LEFT JOIN trips ON pickup_datetime <= at_time AND dropoff_datetime > at_time
GROUP BY at_time
