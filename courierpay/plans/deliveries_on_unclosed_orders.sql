-- Deliveries on orders whose status is not exactly CLOSED.
SELECT d.id, d.order_id, o.order_status, d.courier_id, d.rate, d.tip_sum
FROM dm_deliveries d JOIN dm_orders o ON o.id = d.order_id
WHERE o.order_status <> 'CLOSED'
