WITH priced AS (
    SELECT *, floor(trip_distance)::INTEGER AS whole_miles,
        round(fare_amount * 100)::BIGINT AS cents
    FROM trips
),
compared AS (
    SELECT *, count(*) OVER peers AS peer_count,
        quantile_disc(cents, 0.25) OVER peers AS q1_cents,
        quantile_disc(cents, 0.75) OVER peers AS q3_cents
    FROM priced
    WINDOW peers AS (PARTITION BY rate_code_id, whole_miles)
)
SELECT pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, rate_code_id,
    whole_miles, fare_amount, q1_cents, q3_cents, if(cents < q1_cents, 'low', 'high') AS side
FROM compared
WHERE peer_count >= 20
    AND greatest(q1_cents - cents, cents - q3_cents) > 3 * greatest(q3_cents - q1_cents, 100)
