SELECT state, coalesce(sum(sale_price), 0) AS total_sales,
       coalesce(sum(sale_price) FILTER (status = 'Complete' AND traffic_source = 'Search'), 0)
           AS sales_from_complete_search_users
FROM order_items LEFT JOIN shop_users USING (user_id)
GROUP BY state
