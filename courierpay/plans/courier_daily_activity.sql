-- Counted orders, value, tips and rating sum per courier and date.
WITH c AS {{counted_orders}}
SELECT courier_id, CAST(ts AS DATE) AS order_date, COUNT(*) AS orders,
       CAST(SUM(order_total) AS DECIMAL(24,2)) AS order_total,
       CAST(SUM(tip_sum) AS DECIMAL(24,2)) AS tips, CAST(SUM(rate) AS BIGINT) AS rating_sum
FROM c GROUP BY ALL
