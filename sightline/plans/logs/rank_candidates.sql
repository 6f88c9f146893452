WITH offers AS (
    SELECT DISTINCT entry_id, unnest(range(1, len(media)))::INT AS item_no,
           media[1] AS room, unnest(media[2:]) AS candidate
    FROM service_logs
    WHERE service = 'recommend'
), images AS (
    SELECT DISTINCT file_name, page_num, img_num::INT AS img_num, page_text, image.*
    FROM (SELECT *, unnest(images) AS image, generate_subscripts(images, 1) AS img_num FROM doc_pages)
    WHERE image IS NOT NULL
), firsts AS (
    SELECT * FROM images QUALIFY row_number() OVER (PARTITION BY img_path ORDER BY file_name, page_num, img_num) = 1
), vectors AS MATERIALIZED (
    SELECT img_path, embedding::DOUBLE[] AS vector FROM firsts
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
      AND list_max([abs(x) FOR x IN embedding]) > 0
), scored AS (
    SELECT entry_id, item_no, candidate, list_cosine_similarity(r.vector, c.vector) AS score
    FROM offers
    LEFT JOIN vectors r ON r.img_path = room
    LEFT JOIN vectors c ON c.img_path = candidate
)
SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY round(score, 9) DESC, item_no)::INT AS rank
FROM scored
