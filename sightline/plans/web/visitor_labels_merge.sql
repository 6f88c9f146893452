SELECT fullvisitorid,
       max(CASE WHEN totals.transactions > 0 AND totals.newvisits IS NULL THEN 1 ELSE 0 END)
           AS will_buy_on_return_visit,
       count(*) AS sessions, min(visit_date) AS first_date, max(visit_date) AS last_date
FROM web_sessions
GROUP BY ALL
