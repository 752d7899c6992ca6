WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_count(embedding) = len(embedding)
        AND isfinite(list_max(embedding)) AND isfinite(list_min(embedding))
        AND (list_max(embedding) <> 0 OR list_min(embedding) <> 0)
),
links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON len(x.vector) = len(y.vector) AND x.vec_id <> y.vec_id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.95
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM (
    WITH RECURSIVE reached(vec_id, other) AS (
        SELECT vec_id, vec_id FROM embeddings
        UNION SELECT vec_id, b FROM reached JOIN links ON a = other
    )
    FROM reached
)
GROUP BY vec_id
