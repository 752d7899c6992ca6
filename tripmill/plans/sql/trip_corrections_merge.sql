SELECT * EXCLUDE (run_stamp),
    CASE
        WHEN run_stamp = '2024-04-01' THEN 'kept'
        WHEN min(run_stamp) OVER same_trip = '2024-04-01' THEN 'replaced'
        ELSE 'inserted'
    END AS merge_action
FROM all_trips
WINDOW same_trip AS (
    PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id
)
QUALIFY run_stamp = max(run_stamp) OVER same_trip
