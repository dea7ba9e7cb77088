-- Ratings outside 1 to 5, and tips or ledger amounts below zero.
WITH amounts AS (
    UNPIVOT (SELECT id, orders_total_sum, order_processing_fee, courier_order_sum, courier_tips_sum, courier_reward_sum
             FROM dm_courier_ledger)
    ON COLUMNS(* EXCLUDE id) INTO NAME column_name VALUE amount
)
SELECT 'dm_deliveries' AS table_name, id AS row_id, 'rate' AS column_name, 'rate_range' AS rule, CAST(rate AS VARCHAR) AS value
FROM dm_deliveries WHERE rate NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'dm_deliveries', id, 'tip_sum', 'tip_not_negative', CAST(tip_sum AS VARCHAR) FROM dm_deliveries WHERE tip_sum < 0
UNION ALL
SELECT 'dm_courier_ledger', id, column_name, 'amount_not_negative', CAST(amount AS VARCHAR) FROM amounts WHERE amount < 0
