WITH offences (column_name, bad_value, pickup_datetime) AS (
    SELECT 'vendor_id', vendor_id::VARCHAR, pickup_datetime
    FROM trips WHERE vendor_id NOT IN (1, 2)
    UNION ALL SELECT 'payment_type', payment_type::VARCHAR, pickup_datetime
    FROM trips WHERE payment_type NOT BETWEEN 1 AND 6
    UNION ALL SELECT 'pu_location_id', pu_location_id::VARCHAR, pickup_datetime
    FROM trips WHERE pu_location_id NOT BETWEEN 1 AND 265
    UNION ALL SELECT 'do_location_id', do_location_id::VARCHAR, pickup_datetime
    FROM trips WHERE do_location_id NOT BETWEEN 1 AND 265
    UNION ALL SELECT 'pickup_date', pickup_date::VARCHAR, pickup_datetime
    FROM trips WHERE pickup_date NOT BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
)
SELECT column_name, bad_value, count(*) AS trip_count,
    min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM offences
GROUP BY ALL
