WITH replies AS MATERIALIZED (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS reply FROM service_logs WHERE service = 'inspect'
), latencies AS (
    SELECT server, try_cast(text[:-2] AS DOUBLE) AS latency
    FROM (SELECT resource.name AS server, reply ->> 'predictionLatency' AS text
          FROM replies WHERE json_type(reply, '$.predictionLatency') = 'VARCHAR')
    WHERE regexp_full_match(text[:-2], '[0-9]+(\.[0-9]+)?')
)
SELECT scope, server, count(*) AS requests,
       quantile_cont(latency, 0.75) AS p75, quantile_cont(latency, 0.9) AS p90,
       quantile_cont(latency, 0.95) AS p95, quantile_cont(latency, 0.99) AS p99
FROM (SELECT 'server' AS scope, * FROM latencies UNION ALL SELECT 'all', NULL, latency FROM latencies)
GROUP BY scope, server
