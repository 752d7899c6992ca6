SELECT pu_location_id, do_location_id, count(*) AS estimated_trips,
    (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM trips
GROUP BY pu_location_id, do_location_id
QUALIFY estimated_trips * 500 >= total_trips
