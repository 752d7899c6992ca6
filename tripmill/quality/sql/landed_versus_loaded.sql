WITH files AS (
    SELECT size_bytes,
        array_to_string(regexp_extract_all(object_name, '[^/]+')[2:4], '/') AS stated
    FROM landed_objects
    WHERE container_name = 'raw' AND object_name LIKE 'trips/%.parquet' AND size_bytes > 0
),
entries AS (
    SELECT try_strptime(stated, '%Y/%m/%d')::DATE AS run_date, 'file' AS origin, size_bytes
    FROM files
    WHERE regexp_full_match(stated, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND stated NOT LIKE '0000%'
    UNION ALL SELECT pickup_date, 'trips', 0 FROM stored_trips
    UNION ALL SELECT pickup_date, 'zone_hour', 0 FROM stored_zone_hour
    UNION ALL SELECT pickup_date, 'daily', 0 FROM stored_daily
)
SELECT run_date,
    count(*) FILTER (origin = 'file') AS file_count,
    sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (origin = 'trips') AS trip_rows,
    count(*) FILTER (origin = 'zone_hour') AS zone_hour_rows,
    count(*) FILTER (origin = 'daily') AS daily_rows,
    CASE
        WHEN file_count = 0 THEN 'no_source'
        WHEN count(DISTINCT origin) = 4 THEN 'loaded'
        WHEN count(DISTINCT origin) = 1 THEN 'not_loaded'
        ELSE 'partial'
    END AS status
FROM entries
WHERE run_date IS NOT NULL
GROUP BY run_date
