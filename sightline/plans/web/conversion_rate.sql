SELECT count(DISTINCT fullvisitorid) AS total_visitors,
       count(DISTINCT fullvisitorid) FILTER (totals.transactions IS NOT NULL) AS total_purchasers,
       total_purchasers / nullif(total_visitors, 0) AS conversion_rate
FROM web_sessions
