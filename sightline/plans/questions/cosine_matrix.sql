WITH usable AS MATERIALIZED (
    SELECT query_id, embedding::DOUBLE[] AS vector FROM search_queries
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
      AND list_max([abs(x) FOR x IN embedding]) > 0
)
SELECT a.query_id AS query_a, b.query_id AS query_b, list_cosine_similarity(a.vector, b.vector) AS cosine
FROM usable a, usable b
