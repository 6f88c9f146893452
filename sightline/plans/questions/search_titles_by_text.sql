WITH items AS (
    SELECT id, title FROM questions QUALIFY row_number() OVER (PARTITION BY id ORDER BY revision DESC) = 1
), item_words AS (
    SELECT *, count(*) AS n
    FROM (SELECT id, lower(unnest(regexp_extract_all(title, '[\pL\pN]+'))) AS word
          FROM items)
    GROUP BY ALL
), query_words AS (
    SELECT *, count(*) AS n
    FROM (SELECT query_id, lower(unnest(regexp_extract_all(query_text, '[\pL\pN]+'))) AS word
          FROM search_queries)
    GROUP BY ALL
), scored AS (
    SELECT query_id, id, sum(a * b) AS score
    FROM (SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY query_id)) AS a FROM query_words)
    JOIN (SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY id)) AS b FROM item_words)
        USING (word)
    GROUP BY ALL
), hits AS (
    SELECT *, row_number() OVER (
        PARTITION BY query_id ORDER BY round(score, 9) DESC, id)::INT AS rank
    FROM scored JOIN items USING (id)
    QUALIFY rank <= 20
)
SELECT query_id, rank, id, title, score FROM hits
