-- Every order by calendar month and stored status.
WITH lines AS (SELECT order_id, SUM(total_sum) AS t FROM fct_product_sales GROUP BY order_id)
SELECT t.year, t.month, o.order_status, COUNT(*) AS orders, COUNT(l.order_id) AS with_lines,
       COUNT(*) FILTER (WHERE o.id IN (SELECT order_id FROM dm_deliveries)) AS delivered,
       CAST(COALESCE(SUM(l.t), 0) AS DECIMAL(24,2)) AS order_total
FROM dm_orders o
LEFT JOIN dm_timestamps t ON t.id = o.timestamp_id
LEFT JOIN lines l ON l.order_id = o.id
GROUP BY ALL
