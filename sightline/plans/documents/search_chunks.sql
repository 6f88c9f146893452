WITH pages AS (
    SELECT DISTINCT file_name, page_num, page_text FROM doc_pages
), items AS (
    SELECT file_name, page_num, (start // 900 + 1)::INT AS chunk_number,
           substr(page_text, start + 1, 1000) AS chunk_text, length(page_text)::INT AS page_length
    FROM (SELECT *, unnest(range(0, length(page_text), 900)) AS start FROM pages)
    WHERE start = 0 OR start + 100 < length(page_text)
), item_words AS (
    SELECT *, count(*) AS n
    FROM (SELECT file_name, page_num, chunk_number, lower(unnest(regexp_extract_all(chunk_text, '[\pL\pN]+'))) AS word
          FROM items)
    GROUP BY ALL
), query_words AS (
    SELECT *, count(*) AS n
    FROM (SELECT query_id, lower(unnest(regexp_extract_all(query_text, '[\pL\pN]+'))) AS word
          FROM search_queries)
    GROUP BY ALL
), scored AS (
    SELECT query_id, file_name, page_num, chunk_number, sum(a * b) AS score
    FROM (SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY query_id)) AS a FROM query_words)
    JOIN (SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY file_name, page_num, chunk_number)) AS b FROM item_words)
        USING (word)
    GROUP BY ALL
), hits AS (
    SELECT *, row_number() OVER (
        PARTITION BY query_id ORDER BY round(score, 9) DESC, file_name, page_num, chunk_number)::INT AS rank
    FROM scored JOIN items USING (file_name, page_num, chunk_number)
    QUALIFY rank <= 3
)
SELECT query_id, rank, file_name, page_num, chunk_number, chunk_text, score AS cosine_score FROM hits
