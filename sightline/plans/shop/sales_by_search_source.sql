SELECT CASE traffic_source WHEN 'Search' THEN 'Yes' ELSE 'No' END AS is_search_source, status,
       count(*) AS item_count, count(DISTINCT user_id) AS user_count, coalesce(sum(sale_price), 0) AS total_sales
FROM order_items LEFT JOIN shop_users USING (user_id)
GROUP BY ALL
