WITH quantized AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, stored.vec_id, list_inner_product(asked.weights, stored.weights)::BIGINT AS score
    FROM quantized AS asked JOIN quantized AS stored ON asked.vec_id != stored.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
