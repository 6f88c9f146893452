WITH images AS (
    SELECT DISTINCT file_name, page_num, img_num::INT AS img_num, page_text, image.*
    FROM (SELECT *, unnest(images) AS image, generate_subscripts(images, 1) AS img_num FROM doc_pages)
    WHERE image IS NOT NULL
)
SELECT file_name, page_num, img_num, img_path, octet_length(content) AS byte_count,
       '{"image_bytes": "' || to_base64(content) || '"}' AS request_body
FROM images
WHERE octet_length(content) > 0
