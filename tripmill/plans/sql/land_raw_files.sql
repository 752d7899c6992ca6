WITH files AS (
    SELECT source_file, count(*) AS row_count,
        string_split(regexp_replace(source_file, '\.[^.]*$', ''), '_')[3] AS piece,
        if(regexp_full_match(piece, '[^-]*-[^-]*'), piece, '2024-01') AS stated,
        'trips/' || replace(stated, '-', '/') || '/01/' || source_file AS dated_path
    FROM raw_trips
    GROUP BY source_file
)
SELECT source_file,
    if(list_has_any(string_split(dated_path, '/'), ['', '.', '..'])
       OR EXISTS (FROM files other WHERE starts_with(files.dated_path, other.dated_path || '/')),
       'renamed/' || sha256(source_file), dated_path) AS landed_path,
    if(regexp_full_match(stated, '[0-9]{4}-(0[1-9]|1[0-2])') AND stated NOT LIKE '0000%',
       TRY_CAST(stated || '-01' AS DATE), NULL) AS run_date,
    row_count
FROM files
