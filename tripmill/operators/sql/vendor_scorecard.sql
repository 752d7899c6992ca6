SELECT vendor_id,
    date_trunc('week', pickup_datetime)::DATE AS week_start,
    count(*) AS raw_rows,
    count(*) FILTER (failed_rules <> '') AS invalid_rows,
    count(*) FILTER (failed_rules = '' AND copy_number > 1) AS repeated_rows,
    count(*) FILTER (failed_rules = '' AND copy_number = 1 AND too_fast) AS too_fast_rows,
    count(*) FILTER (failed_rules = '' AND copy_number = 1 AND NOT too_fast) AS trip_rows,
    count(*) FILTER (regexp_full_match(store_and_fwd_flag, ' *[Yy] *')) AS forwarded_rows
FROM numbered
GROUP BY ALL
