WITH labels AS (
    SELECT fullvisitorid,
           max(CASE WHEN totals.transactions > 0 AND totals.newvisits IS NULL THEN 1 ELSE 0 END)
               AS will_buy_on_return_visit
    FROM web_sessions GROUP BY ALL
), visits AS (
    SELECT fullvisitorid, visitid,
           coalesce(totals.bounces, 0) AS bounces, coalesce(totals.timeonsite, 0) AS time_on_site,
           will_buy_on_return_visit
    FROM web_sessions JOIN labels USING (fullvisitorid)
    WHERE totals.newvisits = 1
)
SELECT row_number() OVER (ORDER BY time_on_site DESC, fullvisitorid, visitid, bounces)::INT AS rank, *
FROM visits
QUALIFY rank <= 10
