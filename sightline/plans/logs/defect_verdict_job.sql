WITH entries AS MATERIALIZED (
    SELECT DISTINCT entry_id, logged_at, media[1] AS img_path, CASE WHEN json_valid(body) THEN body END AS reply
    FROM service_logs WHERE service = 'inspect' AND media[1] IS NOT NULL
), latest AS (
    SELECT img_path, count(*) OVER (PARTITION BY img_path) AS verdicts, reply ->> '$.predictionResult.label' AS label,
           CASE WHEN json_type(reply, '$.predictionResult.confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (reply ->> '$.predictionResult.confidence')::DOUBLE END AS confidence
    FROM entries WHERE json_type(reply, '$.predictionResult.label') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY img_path ORDER BY logged_at DESC, entry_id DESC) = 1
), pictures AS (
    SELECT img_path, count(entry_id) AS calls
    FROM (SELECT img_path, entry_id FROM entries UNION ALL SELECT unnest(images).img_path, NULL FROM doc_pages)
    WHERE img_path IS NOT NULL
    GROUP BY img_path
)
SELECT img_path, calls, coalesce(verdicts, 0) AS verdicts, label, confidence,
       CASE WHEN calls = 0 THEN 'unsent' WHEN label IS NULL THEN 'failed' ELSE 'judged' END AS status
FROM pictures LEFT JOIN latest USING (img_path)
