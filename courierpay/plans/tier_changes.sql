-- Courier-months whose pay tier differs from that of the courier's ledger month before.
WITH months AS {{courier_months}}
SELECT a.courier_id, a.settlement_year, a.settlement_month, b.settlement_year AS previous_year,
       b.settlement_month AS previous_month, b.share AS previous_share, a.share
FROM months a JOIN months b ON b.courier_id = a.courier_id AND b.share <> a.share
 AND b.m = (SELECT MAX(x.m) FROM months x WHERE x.courier_id = a.courier_id AND x.m < a.m)
