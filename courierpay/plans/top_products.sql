-- Ten best-selling products by revenue per month, ties sharing a rank.
WITH p AS {{product_sales_by_month}},
m AS (SELECT year, month, SUM(revenue) AS total FROM p GROUP BY ALL),
r AS (SELECT p.*, CAST(RANK() OVER (PARTITION BY year, month ORDER BY revenue DESC) AS INTEGER) AS rank FROM p)
SELECT r.year, r.month, r.rank, r.product_id, r.revenue,
       CASE WHEN m.total = 0 THEN NULL ELSE
         CAST(CAST((CAST(r.revenue * 100 AS HUGEINT) * 20000 + CAST(m.total * 100 AS HUGEINT))
                   // (2 * CAST(m.total * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(5,4)) END AS share
FROM r JOIN m USING (year, month) WHERE r.rank <= 10
