WITH months AS (
    SELECT date_trunc('month', created_at)::DATE AS month,
           coalesce(sum(sale_price::DECIMAL(18, 2) - cost::DECIMAL(18, 2)), 0) AS margin
    FROM order_items
    GROUP BY 1
)
SELECT month, margin::DOUBLE AS total_gross_margin,
       CASE WHEN round(margin) < 0 THEN '-$' ELSE '$' END || format('{:,}', abs(round(margin))::BIGINT) AS display
FROM months
