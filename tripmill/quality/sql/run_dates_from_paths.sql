WITH objects AS (
    SELECT object_name,
        regexp_extract_all(object_name, '[^/]+') AS pieces,
        array_to_string(pieces[2:4], '/') AS stated,
        if(regexp_full_match(stated, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND stated NOT LIKE '0000%',
           try_strptime(stated, '%Y/%m/%d')::DATE, NULL) AS path_date
    FROM landed_objects
    WHERE container_name = 'raw'
)
SELECT object_name, pieces[-1] AS file_name,
    if(len(pieces) < 4, DATE '2024-01-15', path_date) AS run_date,
    CASE WHEN len(pieces) < 4 THEN 'fallback' WHEN path_date IS NULL THEN 'invalid' ELSE 'path' END
        AS status
FROM objects
