WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector, sqrt(list_sum([x::DOUBLE * x FOR x IN embedding])) AS norm
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
),
links AS (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM usable AS one JOIN usable AS other ON one.label = other.label AND len(one.vector) = len(other.vector)
    WHERE one.vec_id != other.vec_id
        AND list_sum([pair[1] * pair[2] FOR pair IN list_zip(one.vector, other.vector)]) / (one.norm * other.norm) >= 0.93
),
reached AS (
    SELECT vec_id, vec_id AS other_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other_id FROM reached JOIN links ON reached.other_id = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other_id) AS component_id, vec_id = min(other_id) AS kept
FROM reached GROUP BY vec_id
