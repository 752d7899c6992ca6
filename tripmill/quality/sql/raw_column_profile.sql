WITH numbers AS (
    SELECT * FROM (
        SELECT source_file, COLUMNS(* EXCLUDE (
            source_file, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag
        ))::DOUBLE
        FROM raw_trips
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
),
others AS (
    SELECT source_file,
        unnest(['tpep_pickup_datetime', 'tpep_dropoff_datetime', 'store_and_fwd_flag'])
            AS column_name,
        unnest([tpep_pickup_datetime::VARCHAR, tpep_dropoff_datetime::VARCHAR, store_and_fwd_flag])
            AS cell
    FROM raw_trips
)
SELECT source_file, column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    count(*) FILTER (isnan(cell)) AS nan_count,
    count(*) FILTER (cell < 0) AS negative_count,
    min(cell) FILTER (NOT isnan(cell)) AS min_value,
    max(cell) FILTER (NOT isnan(cell)) AS max_value
FROM numbers
GROUP BY source_file, column_name
UNION ALL
SELECT source_file, column_name, count(*), count(*) - count(cell), count(DISTINCT cell),
    NULL, NULL, NULL, NULL
FROM others
GROUP BY source_file, column_name
