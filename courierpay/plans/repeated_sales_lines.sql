-- Sales lines repeated with identical content under different ids.
SELECT order_id, product_id, quantity, price, total_sum, COUNT(*) AS lines, list_sort(list(id)) AS ids
FROM fct_product_sales GROUP BY ALL HAVING COUNT(*) > 1
