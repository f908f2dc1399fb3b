-- Compares all pairs of each label. The graphs may miss a link of these, and never add one.
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM usable AS one JOIN usable AS other ON one.label = other.label AND one.vec_id != other.vec_id
    WHERE if(len(one.vector) = len(other.vector), list_cosine_similarity(one.vector, other.vector), 0) >= 0.93
),
reachable (vec_id, other_id) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reachable.vec_id, links.other_id FROM reachable JOIN links ON links.vec_id = reachable.other_id
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE vec_id = reachable.vec_id) AS n_links,
    min(other_id) AS component_id,
    vec_id = component_id AS kept
FROM reachable
GROUP BY vec_id
