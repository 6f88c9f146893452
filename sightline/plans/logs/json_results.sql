WITH replies AS MATERIALIZED (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS reply FROM service_logs WHERE service IS NOT NULL
)
SELECT entry_id, service,
       CASE WHEN coalesce(body, '') = '' THEN 'missing'
            WHEN reply IS NULL OR json_type(reply) NOT IN ('OBJECT', 'ARRAY') THEN 'corrupt'
            WHEN json_type(reply, '$.error') <> 'NULL' THEN 'error'
            ELSE 'ok' END AS outcome,
       CASE WHEN json_type(reply, '$.error.code') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(reply ->> '$.error.code' AS INT) END AS error_code,
       length(body)::INT AS body_length
FROM replies
