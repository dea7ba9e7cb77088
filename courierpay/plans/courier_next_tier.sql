-- Courier-months below the highest tier: the fewest five-star orders that reach the next one (found by trying), and pay there.
WITH c AS {{counted_orders}}, months AS {{courier_months}},
tiers AS (SELECT * FROM (VALUES (5, 7, 150), (7, 8, 175), (8, 10, 200)) AS v(share, next_share, least_pay)),
current_tier AS (SELECT * FROM (VALUES (5, 100), (7, 150), (8, 175)) AS v(share, current_least)),
needed AS (
    SELECT courier_id, settlement_year, settlement_month, MIN(k) AS five_stars_needed
    FROM (SELECT m.*, UNNEST(RANGE(1, 50 * m.n + 2)) AS k FROM months m WHERE share < 10) JOIN tiers USING (share)
    WHERE next_share = CASE WHEN s + 5 * k < 4 * (n + k) THEN 5 WHEN 2 * (s + 5 * k) <= 9 * (n + k) THEN 7
                            WHEN 10 * (s + 5 * k) < 49 * (n + k) THEN 8 ELSE 10 END
    GROUP BY courier_id, settlement_year, settlement_month
)
SELECT c.courier_id, c.settlement_year, c.settlement_month, COUNT(*) AS orders, m.share, t.next_share,
       ANY_VALUE(five_stars_needed) AS five_stars_needed,
       CAST(ROUND(SUM(greatest(CAST(c.order_total AS DECIMAL(18,2)) * CAST(m.share * 0.01 AS DECIMAL(3,2)), current_least)), 2) AS DECIMAL(24,2)) AS pay,
       CAST(ROUND(SUM(greatest(CAST(c.order_total AS DECIMAL(18,2)) * CAST(next_share * 0.01 AS DECIMAL(3,2)), least_pay)), 2) AS DECIMAL(24,2)) AS next_pay
FROM c JOIN months m USING (courier_id, settlement_year, settlement_month) JOIN tiers t USING (share) JOIN current_tier USING (share)
JOIN needed USING (courier_id, settlement_year, settlement_month)
GROUP BY c.courier_id, c.settlement_year, c.settlement_month, m.share, t.next_share
