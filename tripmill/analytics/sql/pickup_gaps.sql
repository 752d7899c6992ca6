WITH gaps AS (
    SELECT pu_location_id, pickup_hour,
        floor(epoch(pickup_datetime))::BIGINT - lag(floor(epoch(pickup_datetime))::BIGINT) OVER (
            PARTITION BY pu_location_id, pickup_date ORDER BY pickup_datetime
        ) AS gap
    FROM trips
)
SELECT pu_location_id, pickup_hour,
    count(*) AS gap_count,
    avg(gap) AS avg_gap_seconds,
    quantile_disc(gap, 0.5) AS median_gap_seconds,
    max(gap) AS max_gap_seconds
FROM gaps
WHERE gap IS NOT NULL
GROUP BY ALL
