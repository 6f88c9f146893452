WITH labels AS (
    SELECT fullvisitorid,
           max(CASE WHEN totals.transactions > 0 AND totals.newvisits IS NULL THEN 1 ELSE 0 END)
               AS will_buy_on_return_visit
    FROM web_sessions GROUP BY ALL
), first_visit_hits AS (
    SELECT * EXCLUDE (hits), unnest(hits) AS hit FROM web_sessions WHERE totals.newvisits = 1
)
SELECT fullvisitorid || '-' || visitid AS unique_session_id,
       CASE WHEN visit_date BETWEEN '20160801' AND '20170430' THEN 'train'
            WHEN visit_date BETWEEN '20170501' AND '20170630' THEN 'eval'
            WHEN visit_date BETWEEN '20170701' AND '20170801' THEN 'predict'
            ELSE 'unused' END AS period,
       coalesce(totals.bounces, 0) AS bounces, coalesce(totals.timeonsite, 0) AS time_on_site,
       coalesce(totals.pageviews, 0) AS pageviews,
       trafficsource.source, trafficsource.medium, channelgrouping, device.devicecategory,
       coalesce(geonetwork.country, '') AS country,
       max(try_cast(hit.ecommerceaction.action_type AS BIGINT))
           FILTER (regexp_full_match(hit.ecommerceaction.action_type, '[0-9]{1,18}'))
           AS latest_ecommerce_progress,
       will_buy_on_return_visit
FROM first_visit_hits JOIN labels USING (fullvisitorid)
GROUP BY ALL
