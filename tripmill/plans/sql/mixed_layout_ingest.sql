WITH legacy AS (
    SELECT * EXCLUDE (
            vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, ratecodeid,
            pulocationid, dolocationid, payment_type
        ),
        TRY_CAST(trunc(vendorid) AS INTEGER) AS vendor_id,
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
        ratecodeid::DOUBLE AS rate_code_id,
        TRY_CAST(trunc(pulocationid) AS INTEGER) AS pu_location_id,
        TRY_CAST(trunc(dolocationid) AS INTEGER) AS do_location_id,
        TRY_CAST(trunc(payment_type) AS INTEGER) AS payment_type
    FROM raw_trips_legacy
)
SELECT DISTINCT * FROM (SELECT * FROM normalized UNION ALL BY NAME SELECT * FROM legacy)
WHERE dropoff_datetime > pickup_datetime
    AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    AND trip_distance BETWEEN 0 AND 500 AND NOT isnan(trip_distance)
    AND fare_amount BETWEEN 0 AND 1000 AND NOT isnan(fare_amount)
    AND (total_amount >= 0 OR isnan(total_amount))
    AND passenger_count BETWEEN 1 AND 6
