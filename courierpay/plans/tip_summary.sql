-- Tips per courier and settlement month.
WITH c AS {{counted_orders}}
SELECT courier_id, settlement_year, settlement_month, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE tip_sum > 0) AS tipped_orders,
       CAST(SUM(tip_sum) AS DECIMAL(24,2)) AS tips_total, MAX(tip_sum) AS max_tip,
       CASE WHEN SUM(order_total) = 0 THEN NULL ELSE
         CAST(CAST((CAST(SUM(tip_sum) * 100 AS HUGEINT) * 20000 + CAST(SUM(order_total) * 100 AS HUGEINT))
                   // (2 * CAST(SUM(order_total) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.0001
              AS DECIMAL(10,4)) END AS tip_rate
FROM c GROUP BY courier_id, settlement_year, settlement_month
