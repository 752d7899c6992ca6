SELECT source_file, pickup_datetime::DATE AS pickup_date,
    count(*) AS raw_rows,
    count(*) FILTER (failed_rules <> '') AS invalid_rows,
    count(*) FILTER (contains(failed_rules, 'time_order')) AS bad_time_rows,
    count(*) FILTER (regexp_matches(failed_rules, 'fare_m|total_min')) AS bad_amount_rows,
    count(*) FILTER (contains(failed_rules, 'passengers')) AS bad_passenger_rows,
    invalid_rows * 10 > raw_rows AS alert
FROM judged
GROUP BY 1, 2
