-- Closed, delivered orders with no sales line.
SELECT o.id AS order_id, o.order_key, t.ts, d.courier_id
FROM dm_orders o
JOIN dm_deliveries d ON d.order_id = o.id
LEFT JOIN dm_timestamps t ON t.id = o.timestamp_id
WHERE o.order_status = 'CLOSED' AND o.id NOT IN (SELECT order_id FROM fct_product_sales WHERE order_id IS NOT NULL)
