WITH pages AS (
    SELECT DISTINCT file_name, page_num, page_text FROM doc_pages
), chunks AS (
    SELECT file_name, page_num, (start // 900 + 1)::INT AS chunk_number,
           substr(page_text, start + 1, 1000) AS chunk_text, length(page_text)::INT AS page_length
    FROM (SELECT *, unnest(range(0, length(page_text), 900)) AS start FROM pages)
    WHERE start = 0 OR start + 100 < length(page_text)
)
SELECT * FROM chunks
