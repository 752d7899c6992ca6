SELECT * EXCLUDE (failed_rules, copy_number, copy_in_file, too_fast),
    CASE
        WHEN failed_rules <> '' THEN failed_rules
        WHEN copy_number > 1 THEN 'duplicate'
        ELSE 'speed'
    END AS reason
FROM numbered
WHERE failed_rules <> '' OR copy_number > 1 OR too_fast
