WITH labels AS (
    SELECT fullvisitorid,
           max(CASE WHEN totals.transactions > 0 AND totals.newvisits IS NULL THEN 1 ELSE 0 END)
               AS will_buy_on_return_visit
    FROM web_sessions GROUP BY ALL
)
SELECT fullvisitorid, visitid,
       coalesce(totals.bounces, 0) AS bounces, coalesce(totals.timeonsite, 0) AS time_on_site,
       will_buy_on_return_visit,
       CASE WHEN visit_date BETWEEN '20160801' AND '20170430' THEN 'train'
            WHEN visit_date BETWEEN '20170501' AND '20170630' THEN 'eval'
            WHEN visit_date BETWEEN '20170701' AND '20170801' THEN 'predict'
            ELSE 'unused' END AS period
FROM web_sessions JOIN labels USING (fullvisitorid)
WHERE totals.newvisits = 1
