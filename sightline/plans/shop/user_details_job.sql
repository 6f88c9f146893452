SELECT order_id, user_id, coalesce(sum(sale_price), 0) AS total_revenue, age, city, state
FROM order_items LEFT JOIN shop_users USING (user_id)
GROUP BY ALL
