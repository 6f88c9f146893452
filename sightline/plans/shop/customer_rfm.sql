SELECT user_id, (DATE '2024-01-01' - max(created_at)::DATE)::INT AS days_since_last_order,
       count(*) AS count_orders, avg(sale_price) AS average_spend
FROM order_items
WHERE user_id IS NOT NULL AND created_at BETWEEN TIMESTAMP '2022-01-01' AND TIMESTAMP '2023-01-01'
GROUP BY user_id
