WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, following) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS following
        FROM worded
    )
    WHERE following IS NOT NULL OR n = 1
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN (
    WITH RECURSIVE reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON a = other
    )
    FROM reached
) USING (doc_id)
GROUP BY doc_id, n
