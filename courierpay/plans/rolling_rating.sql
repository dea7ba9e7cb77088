-- Each courier's rating by month, and over that month and the two calendar months before it.
WITH months AS {{courier_months}}, spans AS (
    SELECT a.courier_id, a.settlement_year, a.settlement_month, a.n, a.s,
           CAST(SUM(b.n) AS HUGEINT) AS n3, CAST(SUM(b.s) AS HUGEINT) AS s3
    FROM months a JOIN months b ON b.courier_id = a.courier_id AND b.m BETWEEN a.m - 2 AND a.m
    GROUP BY ALL
)
SELECT courier_id, settlement_year, settlement_month, n AS orders, s AS rating_sum,
       CAST(CAST((s * 20000 + n) // (2 * n) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS rate_month,
       CAST(CAST((s3 * 20000 + n3) // (2 * n3) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS rate_3m
FROM spans
