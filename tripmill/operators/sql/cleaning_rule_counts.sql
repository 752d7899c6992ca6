WITH rules AS (
    SELECT unnest([
        'pickup_present', 'dropoff_present', 'pu_present', 'do_present', 'time_order',
        'distance_min', 'distance_max', 'fare_min', 'fare_max', 'total_min', 'passengers'
    ]) AS rule_name
),
failures AS (
    SELECT unnest(string_split(failed_rules, ',')) AS rule_name, failed_rules FROM judged
)
SELECT rule_name,
    count(failed_rules) AS failed_rows,
    count(*) FILTER (failed_rules = rule_name) AS only_failed_rows,
    count(failed_rules) / (SELECT greatest(count(*), 1) FROM raw_trips) * 100 AS failed_pct
FROM rules LEFT JOIN failures USING (rule_name)
GROUP BY rule_name
