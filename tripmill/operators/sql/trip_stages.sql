-- The stages from raw records to rollups, for both deliveries. Cross-check queries build on them.
WITH delivered AS (
    SELECT '2024-04-01' AS run_stamp, * FROM raw_trips
    UNION ALL BY NAME
    SELECT '2024-04-08' AS run_stamp, * FROM raw_trips_resent
),
all_normalized AS (
    SELECT
        run_stamp,
        TRY_CAST(trunc(vendorid) AS INTEGER) AS vendor_id,
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
        trip_distance,
        ratecodeid AS rate_code_id,
        store_and_fwd_flag,
        TRY_CAST(trunc(pulocationid) AS INTEGER) AS pu_location_id,
        TRY_CAST(trunc(dolocationid) AS INTEGER) AS do_location_id,
        TRY_CAST(trunc(payment_type) AS INTEGER) AS payment_type,
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
        total_amount, congestion_surcharge, airport_fee, source_file
    FROM delivered
),
all_judged AS (
    SELECT *, concat_ws(',',
        if(trip_distance <= 500, NULL, 'distance_max'),
        if(trip_distance >= 0, NULL, 'distance_min'),
        if(do_location_id IS NOT NULL, NULL, 'do_present'),
        if(dropoff_datetime IS NOT NULL, NULL, 'dropoff_present'),
        if(fare_amount <= 1000, NULL, 'fare_max'),
        if(fare_amount >= 0, NULL, 'fare_min'),
        if(passenger_count BETWEEN 1 AND 6, NULL, 'passengers'),
        if(pickup_datetime IS NOT NULL, NULL, 'pickup_present'),
        if(pu_location_id IS NOT NULL, NULL, 'pu_present'),
        if(dropoff_datetime > pickup_datetime, NULL, 'time_order'),
        if(total_amount >= 0, NULL, 'total_min')
    ) AS failed_rules
    FROM all_normalized
),
all_clean AS (
    SELECT DISTINCT * EXCLUDE (source_file, failed_rules) FROM all_judged WHERE failed_rules = ''
),
all_timed AS (
    SELECT *,
        (floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime))) / 60
            AS trip_duration_minutes
    FROM all_clean
),
all_measured AS (
    SELECT *,
        trip_distance / (nullif(trip_duration_minutes, 0) / 60) AS speed_mph,
        fare_amount / nullif(trip_distance, 0) AS fare_per_mile,
        fare_amount / nullif(trip_duration_minutes, 0) AS fare_per_minute,
        if(fare_amount = 0, 0, tip_amount / fare_amount * 100) AS tip_pct,
        pu_location_id IN (1, 132, 138) OR do_location_id IN (1, 132, 138) AS is_airport_trip,
        hour(pickup_datetime)::INTEGER AS pickup_hour,
        pickup_datetime::DATE AS pickup_date,
        year(pickup_datetime)::INTEGER AS pickup_year,
        month(pickup_datetime)::INTEGER AS pickup_month,
        day(pickup_datetime)::INTEGER AS pickup_day
    FROM all_timed
),
all_trips AS (
    SELECT * FROM all_measured WHERE speed_mph IS NULL OR speed_mph <= 200
),
all_zone_hours AS (
    SELECT pickup_date, pu_location_id, pickup_hour,
        count(*) AS trip_count,
        sum(passenger_count)::BIGINT AS total_passengers,
        avg(trip_distance) AS avg_distance_miles,
        avg(trip_duration_minutes) AS avg_duration_minutes,
        avg(fare_amount) AS avg_fare,
        avg(tip_amount) AS avg_tip,
        avg(tip_pct) AS avg_tip_pct,
        sum(total_amount) AS total_revenue,
        avg(speed_mph) AS avg_speed_mph,
        count(*) FILTER (is_airport_trip) AS airport_trips,
        count(DISTINCT do_location_id) AS unique_destinations,
        run_stamp AS report_date
    FROM all_trips
    GROUP BY ALL
),
judged AS (SELECT * EXCLUDE (run_stamp) FROM all_judged WHERE run_stamp = '2024-04-01'),
normalized AS (SELECT * EXCLUDE (source_file, failed_rules) FROM judged),
clean AS (SELECT * EXCLUDE (run_stamp) FROM all_clean WHERE run_stamp = '2024-04-01'),
trips AS (SELECT * EXCLUDE (run_stamp) FROM all_trips WHERE run_stamp = '2024-04-01'),
resent_trips AS (SELECT * EXCLUDE (run_stamp) FROM all_trips WHERE run_stamp = '2024-04-08'),
zone_hour AS (SELECT * FROM all_zone_hours WHERE report_date = '2024-04-01'),
published_trips AS (
    SELECT pickup_datetime, dropoff_datetime, vendor_id, passenger_count, trip_distance,
        pu_location_id, do_location_id, payment_type, fare_amount,
        if(isfinite(tip_amount), tip_amount, NULL) AS tip_amount,
        if(isfinite(total_amount), total_amount, NULL) AS total_amount,
        trip_duration_minutes, speed_mph,
        if(isfinite(fare_per_mile), fare_per_mile, NULL) AS fare_per_mile,
        if(isfinite(tip_pct), tip_pct, NULL) AS tip_pct,
        is_airport_trip, pickup_hour, pickup_date
    FROM trips
),
-- The main delivery's rows with their position among equal rows, overall and in their file.
numbered AS (
    SELECT * EXCLUDE (record, seconds),
        row_number() OVER (PARTITION BY record ORDER BY source_file) AS copy_number,
        row_number() OVER (PARTITION BY record, source_file) AS copy_in_file,
        coalesce(trip_distance / (nullif(seconds, 0) / 60 / 60) > 200, false) AS too_fast
    FROM (
        SELECT *,
            (vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
             rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type,
             fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
             total_amount, congestion_surcharge, airport_fee) AS record,
            floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime)) AS seconds
        FROM judged
    )
),
-- What is left when the second delivery replaces whole dates, or rollup rows by key.
replaced_trips AS (
    SELECT * FROM all_trips QUALIFY run_stamp = max(run_stamp) OVER (PARTITION BY pickup_date)
),
upserted_zone_hour AS (
    SELECT * FROM all_zone_hours
    QUALIFY report_date
        = max(report_date) OVER (PARTITION BY pickup_date, pu_location_id, pickup_hour)
)
