WITH usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS alike,
        list_inner_product(anchor.vector, other.vector)::BIGINT AS score
    FROM usable AS anchor JOIN usable AS other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 50 = 0
), positives AS (
    SELECT * FROM scored WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positives.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, positives.vec_id ORDER BY scored.score DESC, scored.vec_id)::INT AS rank,
    scored.vec_id AS negative_id, positives.score AS positive_score, scored.score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT scored.alike AND 100 * scored.score BETWEEN 50 * positives.score AND 95 * positives.score
QUALIFY rank <= 3
