WITH pages AS (
    SELECT DISTINCT file_name, page_num, page_text, list_transform(images, lambda image: image.img_desc) AS captions
    FROM doc_pages
), items AS (
    SELECT 'page' AS kind, file_name, page_num, 0 AS item_no, page_text AS text FROM pages
    UNION ALL
    SELECT 'chunk', file_name, page_num, start // 900 + 1, substr(page_text, start + 1, 1000)
    FROM (SELECT *, unnest(range(0, length(page_text), 900)) AS start FROM pages)
    WHERE start = 0 OR start + 100 < length(page_text)
    UNION ALL
    SELECT 'caption', file_name, page_num, generate_subscripts(captions, 1), unnest(captions) FROM pages
), counts AS (
    SELECT *, count(*) AS occurrences
    FROM (SELECT kind, lower(unnest(regexp_extract_all(text, '[\pL\pN]+'))) AS word,
                 file_name, page_num, item_no::INT AS item_no
          FROM items)
    GROUP BY ALL
), weighted AS (
    SELECT *, occurrences / sqrt(sum(occurrences ** 2) OVER (PARTITION BY kind, file_name, page_num, item_no)) AS weight
    FROM counts
)
SELECT *, count(*) OVER holders AS item_count, max(weight) OVER holders AS max_weight
FROM weighted
WINDOW holders AS (PARTITION BY kind, word)
