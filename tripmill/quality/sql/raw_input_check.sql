SELECT container_name,
    count(object_name) AS object_count,
    count(*) FILTER (object_name ^@ 'trips/') AS trip_objects,
    sum(if(object_name ^@ 'trips/', size_bytes, 0))::BIGINT AS trip_bytes,
    count(*) FILTER (object_name ^@ 'trips/' AND size_bytes = 0) AS empty_objects,
    max(modified_at) FILTER (object_name ^@ 'trips/') AS last_modified,
    if(container_name = 'raw', trip_objects, object_count) > 0 AS passed
FROM (VALUES ('raw'), ('processed')) AS containers (container_name)
LEFT JOIN landed_objects USING (container_name)
GROUP BY container_name
