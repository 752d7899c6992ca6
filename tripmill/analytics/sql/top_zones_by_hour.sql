WITH routes AS (
    SELECT pickup_hour, pu_location_id, do_location_id, count(*) AS trips FROM trips GROUP BY ALL
),
zones AS (
    SELECT pickup_hour, pu_location_id, sum(trips)::BIGINT AS trip_count,
        first(do_location_id ORDER BY trips DESC, do_location_id) AS top_destination
    FROM routes
    GROUP BY ALL
)
SELECT pickup_hour,
    (row_number() OVER (PARTITION BY pickup_hour ORDER BY trip_count DESC, pu_location_id))::INTEGER
        AS zone_rank,
    pu_location_id, zone_name, trip_count,
    trip_count / sum(trip_count) OVER (PARTITION BY pickup_hour) AS hour_share,
    top_destination
FROM zones LEFT JOIN zone_lookup ON location_id = pu_location_id
QUALIFY zone_rank <= 10
