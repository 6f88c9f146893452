WITH labels AS (
    SELECT fullvisitorid,
           max(CASE WHEN totals.transactions > 0 AND totals.newvisits IS NULL THEN 1 ELSE 0 END)
               AS will_buy_on_return_visit
    FROM web_sessions GROUP BY ALL
)
SELECT will_buy_on_return_visit, count(*) AS total_visitors FROM labels GROUP BY ALL
