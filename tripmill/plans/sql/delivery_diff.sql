WITH sides AS (
    SELECT pickup_date,
        count(*) FILTER (run_stamp = '2024-04-01') AS old_trips,
        count(*) FILTER (run_stamp = '2024-04-08') AS new_trips,
        sum(if(run_stamp = '2024-04-01' AND NOT isnan(total_amount), total_amount, 0)) AS old_sum,
        sum(if(run_stamp = '2024-04-08' AND NOT isnan(total_amount), total_amount, 0)) AS new_sum
    FROM all_trips
    GROUP BY pickup_date
),
shared AS (
    SELECT pickup_date, count(*) AS in_both
    FROM (SELECT * FROM trips INTERSECT SELECT * FROM resent_trips)
    GROUP BY pickup_date
)
SELECT pickup_date, old_trips, new_trips,
    coalesce(in_both, 0) AS unchanged,
    old_trips - unchanged AS removed,
    new_trips - unchanged AS added,
    old_sum AS old_revenue,
    new_sum AS new_revenue,
    new_trips < old_trips / 2 AS shrinks
FROM sides LEFT JOIN shared USING (pickup_date)
WHERE new_trips > 0
