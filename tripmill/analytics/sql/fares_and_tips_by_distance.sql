SELECT payment_type,
    list_max([start FOR start IN [0, 1, 2, 5, 10, 20] IF start <= trip_distance])
        AS band_from_miles,
    count(*) AS trip_count,
    count(*) FILTER (tip_amount > 0 AND NOT isnan(tip_amount)) AS tipped_trips,
    avg(fare_per_mile) AS avg_fare_per_mile,
    avg(fare_per_minute) AS avg_fare_per_minute,
    avg(tip_pct) FILTER (NOT isnan(tip_pct)) AS avg_tip_pct,
    sum(tip_amount) FILTER (NOT isnan(tip_amount) AND fare_amount > 0)
        / sum(fare_amount) FILTER (NOT isnan(tip_amount) AND fare_amount > 0) * 100
        AS pooled_tip_pct
FROM trips
GROUP BY 1, 2
