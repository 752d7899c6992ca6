WITH events AS (
    SELECT pu_location_id AS location_id, date_trunc('hour', pickup_datetime) AS hour_start,
        -1 AS cabs
    FROM trips
    UNION ALL
    SELECT do_location_id, date_trunc('hour', dropoff_datetime), 1 FROM trips
)
SELECT location_id, hour_start,
    count(*) FILTER (cabs < 0) AS pickups,
    count(*) FILTER (cabs > 0) AS dropoffs,
    sum(cabs)::BIGINT AS net_inflow,
    (sum(sum(cabs)) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT
        AS running_inflow
FROM events
GROUP BY location_id, hour_start
