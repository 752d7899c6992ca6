WITH marked AS (
    SELECT source_file, tpep_pickup_datetime AS pickup,
        string_split(regexp_replace(source_file, '\.[^.]*$', ''), '_')[3] AS piece,
        if(regexp_full_match(piece, '[^-]*-[^-]*'), piece, '2024-01') AS stated,
        count(DISTINCT source_file) OVER (
            PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
                trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid,
                payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                improvement_surcharge, total_amount, congestion_surcharge, airport_fee
        ) AS files
    FROM raw_trips
)
SELECT source_file,
    if(regexp_full_match(stated, '[0-9]{4}-(0[1-9]|1[0-2])') AND stated NOT LIKE '0000%',
       date_diff('month', pickup::DATE, TRY_CAST(stated || '-01' AS DATE)), NULL)::INTEGER
        AS months_late,
    count(*) AS row_count,
    count(*) FILTER (files > 1) AS also_elsewhere
FROM marked
GROUP BY ALL
