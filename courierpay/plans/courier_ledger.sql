-- Monthly courier ledger from 2025-06-20, stated as plain SQL over the warehouse tables.
WITH period AS (
    SELECT id, year, month FROM dm_timestamps WHERE ts >= TIMESTAMP '2025-06-20 00:00:00'
), closed AS (
    SELECT o.id AS order_id, p.year, p.month
    FROM dm_orders o JOIN period p ON o.timestamp_id = p.id
    WHERE o.order_status = 'CLOSED'
), totals AS (
    SELECT order_id, SUM(total_sum) AS t FROM fct_product_sales GROUP BY order_id
), facts AS (
    SELECT d.courier_id, c.year, c.month, tt.t, d.rate, d.tip_sum
    FROM closed c
    JOIN totals tt ON tt.order_id = c.order_id
    JOIN dm_deliveries d ON d.order_id = c.order_id
    JOIN dm_couriers k ON k.id = d.courier_id
), months AS (
    SELECT courier_id, year, month, COUNT(*) AS n, SUM(t) AS total,
           SUM(rate) AS s, SUM(tip_sum) AS tips
    FROM facts GROUP BY courier_id, year, month
), tiers AS (
    SELECT *, CASE WHEN s < 4 * n THEN 5 WHEN 2 * s <= 9 * n THEN 7
                   WHEN 10 * s < 49 * n THEN 8 ELSE 10 END AS share
    FROM months
), pay AS (
    SELECT f.courier_id, f.year, f.month,
           SUM(CASE tr.share WHEN 5 THEN greatest(f.t * 0.05, 100)
                             WHEN 7 THEN greatest(f.t * 0.07, 150)
                             WHEN 8 THEN greatest(f.t * 0.08, 175)
                             ELSE greatest(f.t * 0.10, 200) END) AS pay
    FROM facts f JOIN tiers tr
      ON tr.courier_id = f.courier_id AND tr.year = f.year AND tr.month = f.month
    GROUP BY f.courier_id, f.year, f.month
)
SELECT CAST(tr.courier_id AS VARCHAR) AS courier_id,
       k.courier_name,
       CAST(tr.year AS INTEGER) AS settlement_year,
       CAST(tr.month AS INTEGER) AS settlement_month,
       CAST(tr.n AS INTEGER) AS orders_count,
       CAST(tr.total AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(CAST((20 * tr.s + tr.n) // (2 * tr.n) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(2,1)) AS rate_avg,
       CAST(tr.total * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(p.pay AS DECIMAL(14,2)) AS courier_order_sum,
       CAST(tr.tips AS DECIMAL(14,2)) AS courier_tips_sum,
       CAST((p.pay + tr.tips) * 0.95 AS DECIMAL(14,2)) AS courier_reward_sum
FROM tiers tr
JOIN pay p ON p.courier_id = tr.courier_id AND p.year = tr.year AND p.month = tr.month
JOIN dm_couriers k ON k.id = tr.courier_id
