WITH replies AS MATERIALIZED (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS reply FROM service_logs WHERE service = 'entities'
), reported AS (
    SELECT item ->> 'name' AS name, item ->> 'type' AS entity_type
    FROM (SELECT unnest(json_extract(reply, '$.entities[*]')) AS item FROM replies)
    WHERE json_type(item, '$.name') = 'VARCHAR' AND json_type(item, '$.type') = 'VARCHAR'
), dictionary AS (
    SELECT DISTINCT [lower(w) FOR w IN regexp_extract_all(name, '[\pL\pN]+')] AS name_words, entity_type FROM reported
), pages AS (
    SELECT DISTINCT file_name, page_num, [lower(w) FOR w IN regexp_extract_all(page_text, '[\pL\pN]+')] AS words
    FROM doc_pages
), positions AS (
    SELECT file_name, page_num, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM pages
), runs AS (
    SELECT file_name, page_num, n, string_agg(word, ' ') OVER (
        PARTITION BY file_name, page_num, n ORDER BY position ROWS BETWEEN CURRENT ROW AND n - 1 FOLLOWING) AS entity
    FROM positions, (SELECT DISTINCT len(name_words) AS n FROM dictionary WHERE len(name_words) > 0)
)
SELECT file_name, page_num, entity, entity_type, count(*) AS mentions
FROM runs JOIN dictionary ON entity = array_to_string(name_words, ' ') AND n = len(name_words)
GROUP BY ALL
