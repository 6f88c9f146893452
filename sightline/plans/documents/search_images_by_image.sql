WITH images AS (
    SELECT DISTINCT file_name, page_num, img_num::INT AS img_num, page_text, image.*
    FROM (SELECT *, unnest(images) AS image, generate_subscripts(images, 1) AS img_num FROM doc_pages)
    WHERE image IS NOT NULL
), items AS MATERIALIZED (
    SELECT * FROM images
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
      AND list_max([abs(x) FOR x IN embedding]) > 0
), searches AS MATERIALIZED (
    SELECT query_id, image_embedding FROM search_queries
    WHERE len(image_embedding) = 64 AND len([x FOR x IN image_embedding IF isfinite(x)]) = 64
      AND list_max([abs(x) FOR x IN image_embedding]) > 0
), scored AS (
    SELECT *, list_cosine_similarity(image_embedding::DOUBLE[], embedding::DOUBLE[]) AS cosine_score
    FROM searches, items
)
SELECT query_id,
       row_number() OVER (
           PARTITION BY query_id ORDER BY round(cosine_score, 9) DESC, file_name, page_num, img_num)::INT AS rank,
       file_name, page_num, img_num, img_path, img_desc, cosine_score
FROM scored
QUALIFY rank <= 3
