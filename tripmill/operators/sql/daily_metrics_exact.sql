SELECT pickup_date,
    count(*) AS total_trips,
    sum(passenger_count)::BIGINT AS total_passengers,
    avg(trip_distance) AS avg_distance_miles,
    avg(trip_duration_minutes) AS avg_duration_minutes,
    avg(fare_amount) AS avg_fare,
    avg(tip_pct) AS avg_tip_pct,
    sum(total_amount) AS total_revenue,
    avg(speed_mph) AS avg_speed_mph,
    count(*) FILTER (is_airport_trip) AS airport_trips,
    count(DISTINCT pu_location_id) AS active_pickup_zones,
    '2024-04-01' AS metric_date
FROM trips
GROUP BY pickup_date
