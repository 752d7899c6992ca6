SELECT pickup_date, count(*) AS records,
    (row_number() OVER (ORDER BY pickup_date DESC NULLS LAST))::INTEGER AS recency
FROM stored_trips
GROUP BY pickup_date
