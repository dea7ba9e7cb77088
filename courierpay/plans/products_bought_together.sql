-- Pairs of products that share a closed order, and how much more often than chance they do.
WITH held AS (SELECT DISTINCT l.order_id, l.product_id FROM fct_product_sales l
              WHERE l.order_id IN (SELECT id FROM dm_orders WHERE order_status = 'CLOSED')),
counts AS (SELECT product_id, COUNT(*) AS orders FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together,
       ANY_VALUE(x.orders) AS orders_a, ANY_VALUE(y.orders) AS orders_b,
       CAST((SELECT COUNT(DISTINCT order_id) FROM held) AS DOUBLE) * COUNT(*) / (ANY_VALUE(x.orders) * ANY_VALUE(y.orders)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN counts x ON x.product_id = a.product_id JOIN counts y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
