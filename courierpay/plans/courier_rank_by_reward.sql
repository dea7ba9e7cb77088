-- Top ten couriers by reward per settlement month, ties sharing a rank.
SELECT * FROM (
  SELECT settlement_year, settlement_month,
         CAST(RANK() OVER (PARTITION BY settlement_year, settlement_month
                           ORDER BY courier_reward_sum DESC) AS INTEGER) AS rank,
         courier_id, courier_name, courier_reward_sum, orders_count
  FROM {{courier_ledger}} l) r
WHERE rank <= 10
