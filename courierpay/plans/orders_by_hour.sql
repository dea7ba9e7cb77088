-- Counted orders and value by hour of day per settlement month.
WITH c AS {{counted_orders}}
SELECT settlement_year, settlement_month, CAST(hour(ts) AS INTEGER) AS hour, COUNT(*) AS orders,
       CAST(SUM(order_total) AS DECIMAL(24,2)) AS order_total
FROM c GROUP BY ALL
