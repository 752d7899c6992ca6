WITH timed AS (SELECT * FROM trips WHERE trip_duration_minutes BETWEEN 1 AND 180),
night AS (
    SELECT pu_location_id, do_location_id,
        quantile_disc(trip_duration_minutes, 0.5) AS night_minutes
    FROM timed
    WHERE pickup_hour NOT BETWEEN 6 AND 20
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT coalesce(zone_lookup.borough, 'Unknown') AS borough,
    isodow(pickup_date) >= 6 AS is_weekend,
    pickup_hour,
    count(*) AS trip_count,
    count(DISTINCT (pu_location_id, do_location_id)) AS route_count,
    sum(trip_duration_minutes) / sum(night_minutes) AS delay_index
FROM timed
JOIN night USING (pu_location_id, do_location_id)
LEFT JOIN zone_lookup ON location_id = pu_location_id
GROUP BY 1, 2, 3
