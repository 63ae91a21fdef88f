-- primary_key_violations: the expected result of the primary_key_violations report, in DuckDB SQL.
SELECT table_name, key_value, CAST(n_rows AS BIGINT) AS n_rows, n_distinct_rows FROM (
SELECT 'customers' AS table_name, customer_id AS key_value, SUM(c) AS n_rows, COUNT(*) AS n_distinct_rows
FROM (SELECT *, COUNT(*) AS c FROM customers GROUP BY ALL) x
GROUP BY customer_id
HAVING customer_id IS NULL OR SUM(c) >= 2
UNION ALL
SELECT 'products' AS table_name, product_id AS key_value, SUM(c) AS n_rows, COUNT(*) AS n_distinct_rows
FROM (SELECT *, COUNT(*) AS c FROM products GROUP BY ALL) x
GROUP BY product_id
HAVING product_id IS NULL OR SUM(c) >= 2
UNION ALL
SELECT 'order_headers' AS table_name, order_id AS key_value, SUM(c) AS n_rows, COUNT(*) AS n_distinct_rows
FROM (SELECT *, COUNT(*) AS c FROM order_headers GROUP BY ALL) x
GROUP BY order_id
HAVING order_id IS NULL OR SUM(c) >= 2
UNION ALL
SELECT 'order_items' AS table_name, order_item_id AS key_value, SUM(c) AS n_rows, COUNT(*) AS n_distinct_rows
FROM (SELECT *, COUNT(*) AS c FROM order_items GROUP BY ALL) x
GROUP BY order_item_id
HAVING order_item_id IS NULL OR SUM(c) >= 2
) v
