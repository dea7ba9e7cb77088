-- Each counted order with its courier-month tier share and exact pay.
WITH c AS {{counted_orders}},
m AS (SELECT courier_id, settlement_year, settlement_month,
             CASE WHEN SUM(rate) < 4 * COUNT(*) THEN 5 WHEN 2 * SUM(rate) <= 9 * COUNT(*) THEN 7
                  WHEN 10 * SUM(rate) < 49 * COUNT(*) THEN 8 ELSE 10 END AS share
      FROM c GROUP BY ALL)
SELECT c.order_id, c.courier_id, c.settlement_year, c.settlement_month,
       CAST(c.order_total AS DECIMAL(18,2)) AS order_total, c.rate, c.tip_sum, m.share,
       CAST(CASE m.share WHEN 5 THEN greatest(c.order_total * 0.05, 100)
                         WHEN 7 THEN greatest(c.order_total * 0.07, 150)
                         WHEN 8 THEN greatest(c.order_total * 0.08, 175)
                         ELSE greatest(c.order_total * 0.10, 200) END AS DECIMAL(20,4)) AS pay
FROM c JOIN m USING (courier_id, settlement_year, settlement_month)
