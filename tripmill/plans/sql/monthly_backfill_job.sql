SELECT pickup_datetime::DATE AS pickup_date,
    count(*) AS trip_rows,
    count(DISTINCT (pu_location_id, hour(pickup_datetime))) AS zone_hour_rows,
    count(*) AS total_trips,
    sum(total_amount) AS total_revenue,
    count(DISTINCT source_file) AS files_adding,
    max(source_file) AS last_file
FROM numbered
WHERE failed_rules = '' AND copy_number = 1 AND NOT too_fast
GROUP BY ALL
