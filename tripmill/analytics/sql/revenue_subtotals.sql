SELECT grouping(month_start, borough, payment_type)::INTEGER AS summed_over,
    month_start, borough, payment_type,
    count(*) AS trip_count,
    sum(fare_amount) AS fares,
    sum(if(NOT isnan(tip_amount), tip_amount, 0)) AS tips,
    sum(if(NOT isnan(tolls_amount), tolls_amount, 0)) AS tolls,
    sum(if(NOT isnan(total_amount), total_amount, 0)) AS total_revenue
FROM (SELECT *, date_trunc('month', pickup_date)::DATE AS month_start FROM trips)
LEFT JOIN zone_lookup ON location_id = pu_location_id
GROUP BY CUBE (month_start, borough, payment_type)
HAVING count(*) > 0
