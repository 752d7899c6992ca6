SELECT source_file,
    count(*) AS raw_rows,
    count(*) FILTER (failed_rules = '') AS valid_rows,
    count(*) FILTER (failed_rules = '' AND copy_in_file = 1) AS clean_rows,
    count(*) FILTER (failed_rules = '' AND copy_in_file = 1 AND NOT too_fast) AS trip_rows,
    clean_rows / raw_rows * 100 AS pct_kept
FROM numbered
GROUP BY source_file
