-- batch_key_violations: the expected result of the batch_key_violations check, in DuckDB SQL.
WITH t AS (SELECT DISTINCT batch_id, received_at, target, seq, fields FROM insert_batches),
k AS (
  SELECT batch_id, target, TRY_CAST(fields[1] AS BIGINT) AS key_value
  FROM t
  WHERE len(fields) = CASE target WHEN 'customers' THEN 5 WHEN 'products' THEN 4 WHEN 'orders' THEN 3 WHEN 'order_items' THEN 4 END
    AND (fields[1] IS NULL OR (regexp_full_match(fields[1], '-?[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL))
),
g AS (SELECT batch_id, target, key_value, COUNT(*) AS n_batch_rows FROM k GROUP BY batch_id, target, key_value),
tab AS (
SELECT 'customers' AS target, customer_id AS key_value, COUNT(*) AS n FROM customers GROUP BY customer_id
UNION ALL
SELECT 'products' AS target, product_id AS key_value, COUNT(*) AS n FROM products GROUP BY product_id
UNION ALL
SELECT 'orders' AS target, order_id AS key_value, COUNT(*) AS n FROM order_headers GROUP BY order_id
UNION ALL
SELECT 'order_items' AS target, order_item_id AS key_value, COUNT(*) AS n FROM order_items GROUP BY order_item_id
)
SELECT g.batch_id, g.target, g.key_value, g.n_batch_rows, COALESCE(tab.n, 0) AS n_table_rows
FROM g LEFT JOIN tab ON g.target = tab.target AND g.key_value = tab.key_value
WHERE g.key_value IS NULL OR g.n_batch_rows >= 2 OR COALESCE(tab.n, 0) > 0
