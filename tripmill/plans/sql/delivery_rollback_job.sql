WITH traced AS (
    SELECT * EXCLUDE (source_file, copy_number, copy_in_file),
        bool_or(source_file = 'cab_tripdata_2024-02.parquet') AS withdrawn,
        bool_or(source_file <> 'cab_tripdata_2024-02.parquet') AS stays
    FROM numbered
    WHERE failed_rules = '' AND NOT too_fast
    GROUP BY ALL
)
SELECT pickup_datetime::DATE AS pickup_date,
    count(*) FILTER (NOT stays) AS removed_trips,
    count(*) FILTER (withdrawn AND stays) AS shared_trips,
    count(*) FILTER (stays) AS trip_rows,
    count(DISTINCT (pu_location_id, hour(pickup_datetime))) FILTER (stays) AS zone_hour_rows,
    trip_rows AS zone_hour_trips,
    nullif(trip_rows, 0) AS total_trips,
    sum(total_amount) FILTER (stays) AS total_revenue,
    if(trip_rows = 0, NULL, if(removed_trips > 0, '2024-04-08', '2024-04-01')) AS metric_date
FROM traced
GROUP BY 1
