WITH signed AS (
    SELECT vendor_id, pickup_date,
        [total_amount, -fare_amount, -extra, -mta_tax, -tip_amount, -tolls_amount,
         -improvement_surcharge, -congestion_surcharge, -airport_fee] AS amounts
    FROM trips
),
gaps AS (
    SELECT vendor_id, pickup_date,
        if(list_max([abs(amount) FOR amount IN amounts]) <= 1000000,
           list_sum([round(amount * 100) FOR amount IN amounts]), NULL) AS gap
    FROM signed
)
SELECT vendor_id, pickup_date,
    count(*) AS trip_count,
    count(*) - count(gap) AS unusable,
    count(*) FILTER (gap > 0) AS total_above,
    count(*) FILTER (gap < 0) AS total_below,
    coalesce(sum(gap), 0)::BIGINT AS net_gap_cents
FROM gaps
GROUP BY ALL
