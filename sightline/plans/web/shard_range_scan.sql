SELECT table_suffix, count(*) AS sessions, count(totals.transactions) AS purchases,
       coalesce(sum(len(hits)), 0)::BIGINT AS hit_count
FROM web_sessions
WHERE table_suffix BETWEEN '20160801' AND '20170631'
GROUP BY ALL
