SELECT pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount,
    count(*) AS row_count,
    count(DISTINCT stored_trips) AS versions,
    min(total_amount) AS min_total,
    max(total_amount) AS max_total
FROM stored_trips
GROUP BY ALL
HAVING row_count > 1
