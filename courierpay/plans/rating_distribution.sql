-- Ratings per settlement month over counted orders, with each rating's share.
WITH c AS {{counted_orders}},
r AS (SELECT settlement_year, settlement_month, rate, COUNT(*) AS deliveries FROM c GROUP BY ALL),
m AS (SELECT settlement_year, settlement_month, SUM(deliveries) AS n FROM r GROUP BY ALL)
SELECT r.settlement_year, r.settlement_month, r.rate, r.deliveries,
       CAST(CAST((20000 * r.deliveries + m.n) // (2 * m.n) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(5,4)) AS share
FROM r JOIN m USING (settlement_year, settlement_month)
