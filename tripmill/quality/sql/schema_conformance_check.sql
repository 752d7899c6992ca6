WITH declared AS (
    SELECT unnest(['raw_trips', 'raw_trips_resent', 'raw_trips_legacy']) AS table_name, * FROM (
        SELECT 'BIGINT' AS declared_type,
            unnest(['vendorid', 'pulocationid', 'dolocationid', 'payment_type']) AS column_name
        UNION ALL SELECT 'TIMESTAMP', unnest(['tpep_pickup_datetime', 'tpep_dropoff_datetime'])
        UNION ALL SELECT 'VARCHAR', 'store_and_fwd_flag'
        UNION ALL SELECT 'DOUBLE', unnest([
            'passenger_count', 'trip_distance', 'ratecodeid', 'fare_amount', 'extra', 'mta_tax',
            'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount',
            'congestion_surcharge', 'airport_fee'
        ])
    )
),
present (table_name, column_name, column_type) AS (
    SELECT 'raw_trips', lower(column_name), column_type FROM (DESCRIBE raw_trips)
    UNION ALL
    SELECT 'raw_trips_resent', lower(column_name), column_type FROM (DESCRIBE raw_trips_resent)
    UNION ALL
    SELECT 'raw_trips_legacy', lower(column_name), column_type FROM (DESCRIBE raw_trips_legacy)
),
codes AS (
    SELECT table_name,
        unnest(['vendorid', 'pulocationid', 'dolocationid', 'payment_type', 'passenger_count'])
            AS column_name,
        unnest([vendorid, pulocationid, dolocationid, payment_type, passenger_count]) AS code
    FROM (
        SELECT 'raw_trips' AS table_name, * FROM raw_trips
        UNION ALL BY NAME SELECT 'raw_trips_resent' AS table_name, * FROM raw_trips_resent
        UNION ALL BY NAME SELECT 'raw_trips_legacy' AS table_name, * FROM raw_trips_legacy
        UNION ALL BY NAME SELECT DISTINCT table_name FROM declared
    )
),
casts AS (
    SELECT table_name, column_name,
        count(*) FILTER (code <> trunc(code) AND code > -2147483649 AND code < 2147483648)
            AS truncated_values,
        count(*) FILTER (isnan(code) OR code <= -2147483649 OR code >= 2147483648) AS lost_values
    FROM codes
    GROUP BY ALL
)
SELECT table_name, column_name,
    CASE
        WHEN declared_type IS NULL THEN 'unknown'
        WHEN column_type = declared_type THEN 'ok'
        WHEN column_type IS NOT NULL THEN 'type_differs'
        WHEN column_name IN ('congestion_surcharge', 'airport_fee') THEN 'missing_optional'
        ELSE 'missing_required'
    END AS status,
    truncated_values, lost_values
FROM declared
FULL JOIN present USING (table_name, column_name)
LEFT JOIN casts USING (table_name, column_name)
WHERE column_name <> 'source_file'
