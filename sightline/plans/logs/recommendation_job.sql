WITH offers AS (
    SELECT DISTINCT entry_id, unnest(range(1, len(media)))::INT AS item_no,
           media[1] AS room, unnest(media[2:]) AS candidate
    FROM service_logs
    WHERE service = 'recommend'
), replies AS MATERIALIZED (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS reply FROM service_logs WHERE service = 'recommend'
), verdicts AS (
    SELECT entry_id, try_cast(verdict ->> 'item' AS BIGINT) AS item_no, arg_min(verdict, place) AS verdict
    FROM (SELECT entry_id, unnest(json_extract(reply, '$[*]')) AS verdict,
                 generate_subscripts(json_extract(reply, '$[*]'), 1) AS place
          FROM replies)
    WHERE json_type(verdict, '$.item') IN ('BIGINT', 'UBIGINT')
    GROUP BY 1, 2
)
SELECT offers.*,
       CASE json_type(verdict, '$.fits') WHEN 'BOOLEAN' THEN (verdict ->> 'fits') = 'true' END AS fits,
       CASE json_type(verdict, '$.explanation') WHEN 'VARCHAR' THEN verdict ->> 'explanation' END AS explanation
FROM offers LEFT JOIN verdicts USING (entry_id, item_no)
