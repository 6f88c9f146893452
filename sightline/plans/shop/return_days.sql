SELECT (order_delivered_date - order_return_date)::INT AS return_days,
       count(*) AS item_count, count(DISTINCT order_id) AS order_count
FROM order_items
GROUP BY ALL
