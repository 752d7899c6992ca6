WITH observed AS (
    SELECT date_trunc('month', pickup_date)::DATE AS month_start,
        unnest(['pickup_hour', 'payment_type', 'passenger_count', 'pu_location_id',
                'whole_miles', 'whole_fare']) AS feature,
        unnest([pickup_hour, payment_type, passenger_count, pu_location_id,
                floor(trip_distance), floor(fare_amount)]) AS category
    FROM trips
),
shares AS (
    SELECT month_start, feature, category,
        (sum(count(*)) OVER (PARTITION BY month_start, feature))::BIGINT AS total,
        count(*) / total AS share
    FROM observed
    GROUP BY month_start, feature, category
)
-- The distance between two distributions is one minus their overlap.
SELECT later.month_start, later.feature, later.total AS trip_count,
    earlier.total AS previous_count,
    1 - sum(if(later.category IS NOT DISTINCT FROM earlier.category,
               least(later.share, earlier.share), 0)) AS drift
FROM shares AS later
JOIN shares AS earlier
    ON earlier.feature = later.feature
    AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
GROUP BY ALL
