-- The ledger over the whole order history (no reporting cutoff).
WITH closed AS (
    SELECT o.id AS order_id, t.year, t.month
    FROM dm_orders o JOIN dm_timestamps t ON o.timestamp_id = t.id
    WHERE o.order_status = 'CLOSED'
), totals AS (
    SELECT order_id, SUM(total_sum) AS t FROM fct_product_sales GROUP BY order_id
), facts AS (
    SELECT d.courier_id, c.year, c.month, tt.t, d.rate, d.tip_sum
    FROM closed c JOIN totals tt ON tt.order_id = c.order_id
    JOIN dm_deliveries d ON d.order_id = c.order_id
    JOIN dm_couriers k ON k.id = d.courier_id
), months AS (
    SELECT courier_id, year, month, COUNT(*) AS n, SUM(t) AS total, SUM(rate) AS s, SUM(tip_sum) AS tips,
           SUM(greatest(t * 0.05, 100)) AS p5, SUM(greatest(t * 0.07, 150)) AS p7,
           SUM(greatest(t * 0.08, 175)) AS p8, SUM(greatest(t * 0.10, 200)) AS p10
    FROM facts GROUP BY courier_id, year, month
), priced AS (
    SELECT *, CASE WHEN s < 4 * n THEN p5 WHEN 2 * s <= 9 * n THEN p7 WHEN 10 * s < 49 * n THEN p8 ELSE p10 END AS pay
    FROM months
)
SELECT CAST(p.courier_id AS VARCHAR) AS courier_id, k.courier_name,
       CAST(p.year AS INTEGER) AS settlement_year, CAST(p.month AS INTEGER) AS settlement_month,
       CAST(p.n AS INTEGER) AS orders_count, CAST(p.total AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(CAST((20 * p.s + p.n) // (2 * p.n) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(2,1)) AS rate_avg,
       CAST(p.total * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(p.pay AS DECIMAL(14,2)) AS courier_order_sum,
       CAST(p.tips AS DECIMAL(14,2)) AS courier_tips_sum,
       CAST((p.pay + p.tips) * 0.95 AS DECIMAL(14,2)) AS courier_reward_sum
FROM priced p JOIN dm_couriers k ON k.id = p.courier_id
