WITH files AS (
    SELECT repo, file_name,
           coalesce('----- File: ' || file_name || ' -----' || chr(10)
                    || string_agg(page_text, chr(10) ORDER BY page_num)
                    || chr(10) || repeat('-', 25) || chr(10), '') AS block
    FROM (SELECT DISTINCT repo, file_name, page_num, page_text FROM doc_pages)
    GROUP BY repo, file_name
), placed AS (
    SELECT *, sum(length(block)) OVER (PARTITION BY repo ORDER BY file_name) - length(block) AS earlier FROM files
)
SELECT repo, (1 + earlier // 100000)::BIGINT AS bundle_no,
       list(file_name ORDER BY file_name) AS file_index, string_agg(block, '' ORDER BY file_name) AS code_text
FROM placed
GROUP BY 1, 2
