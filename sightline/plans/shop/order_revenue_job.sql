SELECT order_id, coalesce(sum(sale_price), 0) AS total_revenue FROM order_items GROUP BY ALL
