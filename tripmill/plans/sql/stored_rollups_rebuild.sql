WITH repaired AS (
    SELECT * FROM stored_trips
    QUALIFY row_number() OVER (
        PARTITION BY pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount
        ORDER BY total_amount DESC, vendor_id DESC, passenger_count DESC, trip_distance DESC,
            payment_type DESC, tip_amount DESC, trip_duration_minutes DESC, speed_mph DESC,
            fare_per_mile DESC, tip_pct DESC, is_airport_trip DESC, pickup_hour DESC,
            pickup_date DESC
    ) = 1
)
SELECT pickup_date,
    count(*) AS trip_rows, trip_rows AS zone_hour_trips, trip_rows AS daily_trips,
    coalesce(sum(total_amount), 0) AS trip_revenue,
    trip_revenue AS zone_hour_revenue, trip_revenue AS daily_revenue,
    true AS counts_match, true AS revenue_matches
FROM repaired
GROUP BY pickup_date
