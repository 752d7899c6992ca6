WITH vendor_hours AS (
    SELECT vendor_id,
        unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 HOUR)) AS start
    FROM (SELECT DISTINCT vendor_id FROM trips WHERE vendor_id IS NOT NULL)
),
silent AS (
    SELECT *, epoch(start) / 3600 - row_number() OVER (PARTITION BY vendor_id ORDER BY start) AS run
    FROM (
        SELECT * FROM vendor_hours
        EXCEPT SELECT vendor_id, date_trunc('hour', pickup_datetime) FROM trips
    )
)
SELECT vendor_id, min(start) AS gap_start, max(start) + INTERVAL 1 HOUR AS gap_end,
    count(*)::INTEGER AS empty_hours
FROM silent
GROUP BY vendor_id, run
