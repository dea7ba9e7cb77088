-- Orders the ledger counts, one row per order and delivery, with the order's calendar fields.
SELECT o.id AS order_id, d.courier_id, t.year AS settlement_year, t.month AS settlement_month,
       t.ts, tt.t AS order_total, d.rate, d.tip_sum
FROM dm_orders o
JOIN dm_timestamps t ON t.id = o.timestamp_id
JOIN (SELECT order_id, SUM(total_sum) AS t FROM fct_product_sales GROUP BY order_id) tt
  ON tt.order_id = o.id
JOIN dm_deliveries d ON d.order_id = o.id
WHERE o.order_status = 'CLOSED' AND t.ts >= TIMESTAMP '2025-06-20 00:00:00'
  AND d.courier_id IN (SELECT id FROM dm_couriers)
