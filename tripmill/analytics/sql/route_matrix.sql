SELECT pu_location_id, do_location_id,
    count(*) AS trip_count,
    sum(passenger_count)::BIGINT AS total_passengers,
    avg(trip_distance) AS avg_distance_miles,
    avg(fare_amount) AS avg_fare,
    sum(if(isnan(total_amount), 0, total_amount)) AS total_revenue,
    list_sort(list(trip_duration_minutes))[(count(*) + 1) // 2] AS median_minutes,
    list_sort(list(trip_duration_minutes))[(count(*) * 9 + 9) // 10] AS p90_minutes
FROM trips
GROUP BY pu_location_id, do_location_id
