-- Couriers by first settlement month, and how many of them are active in each month after it.
WITH months AS {{courier_months}},
first AS (SELECT courier_id, MIN(m) AS c FROM months GROUP BY courier_id)
SELECT c // 12 AS cohort_year, c % 12 + 1 AS cohort_month, m - c AS month_offset,
       (SELECT COUNT(*) FROM first f WHERE f.c = first.c) AS cohort_size, COUNT(*) AS active
FROM first JOIN months USING (courier_id) GROUP BY c, m
