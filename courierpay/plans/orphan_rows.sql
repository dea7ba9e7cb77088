-- Child rows whose foreign key matches no parent id.
SELECT 'delivery_order' AS rule, 'dm_deliveries' AS table_name, id AS row_id, order_id AS missing_id
FROM dm_deliveries WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM dm_orders WHERE id IS NOT NULL)
UNION ALL
SELECT 'delivery_courier', 'dm_deliveries', id, courier_id
FROM dm_deliveries WHERE courier_id IS NOT NULL AND courier_id NOT IN (SELECT id FROM dm_couriers WHERE id IS NOT NULL)
UNION ALL
SELECT 'order_timestamp', 'dm_orders', id, timestamp_id
FROM dm_orders WHERE timestamp_id IS NOT NULL AND timestamp_id NOT IN (SELECT id FROM dm_timestamps WHERE id IS NOT NULL)
UNION ALL
SELECT 'sale_order', 'fct_product_sales', id, order_id
FROM fct_product_sales WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM dm_orders WHERE id IS NOT NULL)
