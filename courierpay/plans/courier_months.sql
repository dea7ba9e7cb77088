-- Courier-months of the ledger: orders, rating sum, pay tier and a running month number.
WITH c AS {{counted_orders}}
SELECT courier_id, settlement_year, settlement_month, settlement_year * 12 + settlement_month - 1 AS m,
       COUNT(*) AS n, CAST(SUM(rate) AS BIGINT) AS s, SUM(order_total) AS total,
       CASE WHEN SUM(rate) < 4 * COUNT(*) THEN 5 WHEN 2 * SUM(rate) <= 9 * COUNT(*) THEN 7
            WHEN 10 * SUM(rate) < 49 * COUNT(*) THEN 8 ELSE 10 END AS share
FROM c GROUP BY courier_id, settlement_year, settlement_month
