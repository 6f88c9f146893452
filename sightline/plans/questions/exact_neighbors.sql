WITH newest AS (
    SELECT * FROM questions QUALIFY row_number() OVER (PARTITION BY id ORDER BY revision DESC) = 1
), items AS MATERIALIZED (
    SELECT id, title, embedding::DOUBLE[] AS item FROM newest
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), searches AS MATERIALIZED (
    SELECT query_id, embedding::DOUBLE[] AS search FROM search_queries
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), scored AS (
    SELECT query_id, id, title, list_dot_product(search, item) AS score FROM searches, items
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, id)::INT AS rank,
       id, title, score
FROM scored
QUALIFY rank <= 20
