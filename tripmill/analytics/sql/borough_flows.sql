SELECT date_trunc('month', pickup_date)::DATE AS month_start,
    coalesce(origin.borough, 'Unknown') AS from_borough,
    coalesce(destination.borough, 'Unknown') AS to_borough,
    count(*) AS trip_count,
    sum(if(isnan(total_amount), 0, total_amount)) AS total_revenue,
    avg(speed_mph) AS avg_speed_mph,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start, from_borough) AS origin_share
FROM trips
LEFT JOIN zone_lookup AS origin ON origin.location_id = pu_location_id
LEFT JOIN zone_lookup AS destination ON destination.location_id = do_location_id
GROUP BY month_start, from_borough, to_borough
