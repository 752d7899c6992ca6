WITH lookbacks AS (
    SELECT pickup_date, pu_location_id, pickup_hour, trip_count,
        pickup_date - unnest([7, 14, 21, 28]) AS earlier_date
    FROM zone_hour
),
baselines AS (
    SELECT now.pickup_date, now.pu_location_id, now.pickup_hour, now.trip_count,
        avg(coalesce(earlier.trip_count, 0)) AS baseline
    FROM lookbacks AS now
    LEFT JOIN zone_hour AS earlier
        ON earlier.pickup_date = now.earlier_date
        AND earlier.pu_location_id = now.pu_location_id
        AND earlier.pickup_hour = now.pickup_hour
    WHERE now.earlier_date IN (SELECT pickup_date FROM zone_hour)
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT *, trip_count - baseline AS excess
FROM baselines
WHERE trip_count >= 3 * baseline AND trip_count >= baseline + 5
