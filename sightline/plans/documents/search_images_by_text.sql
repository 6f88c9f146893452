WITH items AS (
    SELECT DISTINCT file_name, page_num, img_num::INT AS img_num, page_text, image.*
    FROM (SELECT *, unnest(images) AS image, generate_subscripts(images, 1) AS img_num FROM doc_pages)
    WHERE image IS NOT NULL
), item_words AS (
    SELECT *, count(*) AS n
    FROM (SELECT file_name, page_num, img_num, lower(unnest(regexp_extract_all(img_desc, '[\pL\pN]+'))) AS word
          FROM items)
    GROUP BY ALL
), query_words AS (
    SELECT *, count(*) AS n
    FROM (SELECT query_id, lower(unnest(regexp_extract_all(query_text, '[\pL\pN]+'))) AS word
          FROM search_queries)
    GROUP BY ALL
), scored AS (
    SELECT query_id, file_name, page_num, img_num, sum(a * b) AS score
    FROM (SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY query_id)) AS a FROM query_words)
    JOIN (SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY file_name, page_num, img_num)) AS b FROM item_words)
        USING (word)
    GROUP BY ALL
), hits AS (
    SELECT *, row_number() OVER (
        PARTITION BY query_id ORDER BY round(score, 9) DESC, file_name, page_num, img_num)::INT AS rank
    FROM scored JOIN items USING (file_name, page_num, img_num)
    QUALIFY rank <= 3
)
SELECT query_id, rank, file_name, page_num, img_num, img_path, img_desc, page_text, score AS cosine_score
FROM hits
