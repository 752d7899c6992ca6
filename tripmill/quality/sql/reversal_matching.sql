WITH reversals AS (
    SELECT vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
        fare_amount, count(*) AS reversal_rows
    FROM normalized
    WHERE fare_amount < 0
    GROUP BY ALL
)
SELECT r.*, count(t.fare_amount) AS matched_trips,
    coalesce(sum(t.total_amount) FILTER (NOT isnan(t.total_amount)), 0) AS matched_revenue
FROM reversals AS r
LEFT JOIN trips AS t
    ON t.vendor_id IS NOT DISTINCT FROM r.vendor_id
    AND t.pickup_datetime = r.pickup_datetime AND t.dropoff_datetime = r.dropoff_datetime
    AND t.pu_location_id = r.pu_location_id AND t.do_location_id = r.do_location_id
    AND t.fare_amount = -r.fare_amount
GROUP BY ALL
