SELECT *, count(*) OVER duplicates AS copies
FROM stored_trips
WINDOW duplicates AS (
    PARTITION BY pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount
)
QUALIFY row_number() OVER (
    duplicates ORDER BY total_amount DESC, vendor_id DESC, passenger_count DESC,
        trip_distance DESC, payment_type DESC, tip_amount DESC, trip_duration_minutes DESC,
        speed_mph DESC, fare_per_mile DESC, tip_pct DESC, is_airport_trip DESC, pickup_hour DESC,
        pickup_date DESC
) = 1
