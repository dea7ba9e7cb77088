-- Per month and pay tier: courier-months, orders, orders paid the tier's minimum, value, and courier-months on a tier's edge.
WITH c AS {{counted_orders}}, months AS {{courier_months}},
minimum AS (SELECT * FROM (VALUES (5, 100), (7, 150), (8, 175), (10, 200)) AS v(share, least_pay)),
at_minimum AS (
    SELECT settlement_year, settlement_month, share, COUNT(*) AS orders
    FROM c JOIN months USING (courier_id, settlement_year, settlement_month) JOIN minimum USING (share)
    WHERE share * order_total <= 100 * least_pay
    GROUP BY settlement_year, settlement_month, share
)
SELECT m.settlement_year, m.settlement_month, m.share, COUNT(*) AS couriers, CAST(SUM(n) AS BIGINT) AS orders,
       COALESCE(MAX(a.orders), 0) AS orders_at_minimum, CAST(SUM(total) AS DECIMAL(24,2)) AS total_sum,
       COUNT(*) FILTER (WHERE s = 4 * n OR 2 * s = 9 * n OR 10 * s = 49 * n) AS on_edge
FROM months m LEFT JOIN at_minimum a USING (settlement_year, settlement_month, share)
GROUP BY m.settlement_year, m.settlement_month, m.share
