WITH inputs AS (
    SELECT fullvisitorid, visitid, table_suffix <= '20170631' AS is_training,
           totals.pageviews, totals.timeonsite,
           [device.ismobile::VARCHAR, device.operatingsystem, geonetwork.country] AS categories
    FROM web_sessions
), slots AS (
    SELECT *, (row_number() OVER (ORDER BY input, category) - 1)::INT AS slot
    FROM (SELECT DISTINCT unnest([1, 2, 3]) AS input, unnest(categories) AS category FROM inputs WHERE is_training)
)
SELECT fullvisitorid, visitid,
       coalesce(pageviews, (SELECT avg(pageviews) FROM inputs WHERE is_training), 0) AS pageviews,
       coalesce(timeonsite, (SELECT avg(timeonsite) FROM inputs WHERE is_training), 0) AS time_on_site,
       list_filter([a.slot, b.slot, c.slot], lambda slot: slot IS NOT NULL) AS active_slots,
       (SELECT count(*) FROM slots)::INT AS slot_count
FROM inputs
LEFT JOIN slots a ON a.input = 1 AND a.category IS NOT DISTINCT FROM categories[1]
LEFT JOIN slots b ON b.input = 2 AND b.category IS NOT DISTINCT FROM categories[2]
LEFT JOIN slots c ON c.input = 3 AND c.category IS NOT DISTINCT FROM categories[3]
WHERE NOT is_training
