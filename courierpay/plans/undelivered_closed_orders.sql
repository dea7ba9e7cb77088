-- Closed orders in the period with sales lines and no delivery.
SELECT o.id AS order_id, o.order_key, t.ts, CAST(SUM(s.total_sum) AS DECIMAL(18,2)) AS order_total
FROM dm_orders o
JOIN dm_timestamps t ON t.id = o.timestamp_id
JOIN fct_product_sales s ON s.order_id = o.id
WHERE o.order_status = 'CLOSED' AND t.ts >= TIMESTAMP '2025-06-20 00:00:00'
  AND o.id NOT IN (SELECT order_id FROM dm_deliveries WHERE order_id IS NOT NULL)
GROUP BY o.id, o.order_key, t.ts
