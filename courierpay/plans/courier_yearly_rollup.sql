-- Ledger totals per courier and year, per year, and over everything.
WITH l AS {{courier_ledger}}, levels AS (
    SELECT 'courier_year' AS level, courier_id, settlement_year, * EXCLUDE (courier_id, settlement_year) FROM l
    UNION ALL SELECT 'year', NULL, settlement_year, * EXCLUDE (courier_id, settlement_year) FROM l
    UNION ALL SELECT 'all', NULL, NULL, * EXCLUDE (courier_id, settlement_year) FROM l
)
SELECT level, courier_id, settlement_year, CAST(SUM(orders_count) AS BIGINT) AS orders,
       CAST(SUM(orders_total_sum) AS DECIMAL(24,2)) AS orders_total_sum,
       CAST(SUM(courier_order_sum) AS DECIMAL(24,2)) AS courier_order_sum,
       CAST(SUM(courier_tips_sum) AS DECIMAL(24,2)) AS courier_tips_sum,
       CAST(SUM(courier_reward_sum) AS DECIMAL(24,2)) AS courier_reward_sum
FROM levels GROUP BY level, courier_id, settlement_year
