-- Company totals per settlement month over the rounded ledger rows.
SELECT settlement_year, settlement_month, COUNT(*) AS couriers,
       CAST(SUM(orders_count) AS BIGINT) AS orders,
       CAST(SUM(orders_total_sum) AS DECIMAL(24,2)) AS orders_total_sum,
       CAST(SUM(order_processing_fee) AS DECIMAL(24,2)) AS order_processing_fee,
       CAST(SUM(courier_order_sum) AS DECIMAL(24,2)) AS courier_order_sum,
       CAST(SUM(courier_tips_sum) AS DECIMAL(24,2)) AS courier_tips_sum,
       CAST(SUM(courier_reward_sum) AS DECIMAL(24,2)) AS courier_reward_sum
FROM {{courier_ledger}} l
GROUP BY settlement_year, settlement_month
