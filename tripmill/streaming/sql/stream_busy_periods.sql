WITH marked AS (
    SELECT pu_location_id, pickup_datetime, passenger_count,
        pickup_datetime - INTERVAL 10 MINUTE
            > lag(pickup_datetime) OVER (PARTITION BY pu_location_id ORDER BY pickup_datetime)
            AS opens
    FROM trips
),
periods AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY pu_location_id ORDER BY pickup_datetime) AS run
    FROM marked
)
SELECT pu_location_id,
    min(pickup_datetime) AS first_pickup,
    max(pickup_datetime) AS last_pickup,
    count(*) AS trip_count,
    sum(passenger_count)::BIGINT AS total_passengers
FROM periods
GROUP BY pu_location_id, run
HAVING count(*) >= 3
