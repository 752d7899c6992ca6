WITH entries AS (
    SELECT pickup_date, 'trips' AS origin, 1 AS trips, total_amount AS amount FROM stored_trips
    UNION ALL SELECT pickup_date, 'zone_hour', trip_count, total_revenue FROM stored_zone_hour
    UNION ALL SELECT pickup_date, 'daily', total_trips, total_revenue FROM stored_daily
)
SELECT pickup_date,
    sum(if(origin = 'trips', trips, 0))::BIGINT AS trip_rows,
    sum(if(origin = 'zone_hour', trips, 0))::BIGINT AS zone_hour_trips,
    sum(if(origin = 'daily', trips, 0))::BIGINT AS daily_trips,
    sum(if(origin = 'trips' AND isfinite(amount), amount, 0)) AS trip_revenue,
    sum(if(origin = 'zone_hour' AND isfinite(amount), amount, 0)) AS zone_hour_revenue,
    sum(if(origin = 'daily' AND isfinite(amount), amount, 0)) AS daily_revenue,
    trip_rows = zone_hour_trips AND trip_rows = daily_trips AS counts_match,
    greatest(trip_revenue, zone_hour_revenue, daily_revenue)
        - least(trip_revenue, zone_hour_revenue, daily_revenue) < 0.005 AS revenue_matches
FROM entries
GROUP BY pickup_date
