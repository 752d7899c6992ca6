SELECT pickup_date, pu_location_id, pickup_hour,
    if(pickup_date IS NULL OR pu_location_id IS NULL OR pickup_hour IS NULL,
       'null_key', 'repeated_key') AS problem,
    count(*) AS row_count,
    count(DISTINCT (
        trip_count, total_passengers, avg_distance_miles, avg_duration_minutes, avg_fare, avg_tip,
        avg_tip_pct, total_revenue, avg_speed_mph, airport_trips, unique_destinations
    )) AS versions,
    count(DISTINCT report_date) AS run_stamps
FROM stored_zone_hour
GROUP BY pickup_date, pu_location_id, pickup_hour
HAVING row_count > 1 OR problem = 'null_key'
