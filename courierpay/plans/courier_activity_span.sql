-- Each courier's first and last counted order, active months, orders, and longest break in months.
WITH c AS {{counted_orders}}, months AS {{courier_months}}, gaps AS (
    SELECT a.courier_id, MIN(b.m) - a.m - 1 AS gap
    FROM months a JOIN months b ON b.courier_id = a.courier_id AND b.m > a.m GROUP BY a.courier_id, a.m
)
SELECT courier_id, MIN(ts) AS first_order_ts, MAX(ts) AS last_order_ts,
       COUNT(DISTINCT settlement_year * 12 + settlement_month) AS active_months, COUNT(*) AS orders,
       COALESCE((SELECT MAX(gap) FROM gaps g WHERE g.courier_id = c.courier_id), 0) AS gap_months
FROM c GROUP BY courier_id
