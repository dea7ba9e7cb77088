-- Sales per product and month over closed orders from 2025-06-20.
SELECT s.product_id, t.year, t.month, COUNT(*) AS lines, CAST(SUM(s.quantity) AS BIGINT) AS quantity,
       CAST(SUM(s.total_sum) AS DECIMAL(24,2)) AS revenue, COUNT(DISTINCT s.order_id) AS orders
FROM fct_product_sales s
JOIN dm_orders o ON o.id = s.order_id
JOIN dm_timestamps t ON t.id = o.timestamp_id
WHERE o.order_status = 'CLOSED' AND t.ts >= TIMESTAMP '2025-06-20 00:00:00'
GROUP BY ALL
