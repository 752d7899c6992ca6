WITH days AS (
    SELECT pickup_date, count(*) AS total_trips,
        sum(if(isnan(total_amount), 0, total_amount)) AS total_revenue
    FROM trips
    GROUP BY pickup_date
)
SELECT *,
    sum(total_trips) OVER (ORDER BY pickup_date RANGE INTERVAL 6 DAY PRECEDING) / 7
        AS avg_trips_7d,
    total_trips / sum(total_trips) OVER (
        ORDER BY pickup_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING
    ) AS week_ratio,
    sum(total_revenue) OVER (PARTITION BY date_trunc('month', pickup_date) ORDER BY pickup_date)
        AS month_to_date_revenue
FROM days
