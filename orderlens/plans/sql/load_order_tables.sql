-- load_order_tables: the expected result of the load_order_tables job, in DuckDB SQL.
WITH c_d AS (SELECT DISTINCT * FROM customers),
c_j AS (
  SELECT *, CASE
    WHEN customer_id IS NULL THEN 'null_key'
    WHEN COUNT(*) OVER (PARTITION BY customer_id) > 1 THEN 'duplicate_key'
    WHEN length(customer_name) > 50 OR length(city) > 50 OR length(state) > 50 THEN 'too_long'
  END AS reason
  FROM c_d
),
c_ok AS (SELECT * FROM c_j WHERE reason IS NULL),
p_d AS (SELECT DISTINCT * FROM products),
p_j AS (
  SELECT *, CASE
    WHEN product_id IS NULL THEN 'null_key'
    WHEN COUNT(*) OVER (PARTITION BY product_id) > 1 THEN 'duplicate_key'
    WHEN length(product_name) > 50 OR length(category) > 50 THEN 'too_long'
  END AS reason
  FROM p_d
),
p_ok AS (SELECT * FROM p_j WHERE reason IS NULL),
o_d AS (SELECT DISTINCT * FROM order_headers),
o_j AS (
  SELECT *, CASE
    WHEN order_id IS NULL THEN 'null_key'
    WHEN COUNT(*) OVER (PARTITION BY order_id) > 1 THEN 'duplicate_key'
    WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c_ok) THEN 'orphan'
  END AS reason
  FROM o_d
),
o_ok AS (SELECT * FROM o_j WHERE reason IS NULL),
i_d AS (SELECT DISTINCT * FROM order_items),
i_j AS (
  SELECT *, CASE
    WHEN order_item_id IS NULL THEN 'null_key'
    WHEN COUNT(*) OVER (PARTITION BY order_item_id) > 1 THEN 'duplicate_key'
    WHEN (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o_ok))
      OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM p_ok)) THEN 'orphan'
  END AS reason
  FROM i_d
),
i_ok AS (SELECT * FROM i_j WHERE reason IS NULL)
SELECT 'customers' AS table_name,
       (SELECT COUNT(*) FROM customers) AS rows_read,
       (SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM c_d) AS repeats_dropped,
       (SELECT COUNT(*) FROM c_j WHERE reason IS NOT NULL) AS rows_quarantined,
       (SELECT COUNT(*) FROM c_ok) AS rows_loaded
UNION ALL
SELECT 'products' AS table_name,
       (SELECT COUNT(*) FROM products) AS rows_read,
       (SELECT COUNT(*) FROM products) - (SELECT COUNT(*) FROM p_d) AS repeats_dropped,
       (SELECT COUNT(*) FROM p_j WHERE reason IS NOT NULL) AS rows_quarantined,
       (SELECT COUNT(*) FROM p_ok) AS rows_loaded
UNION ALL
SELECT 'order_headers' AS table_name,
       (SELECT COUNT(*) FROM order_headers) AS rows_read,
       (SELECT COUNT(*) FROM order_headers) - (SELECT COUNT(*) FROM o_d) AS repeats_dropped,
       (SELECT COUNT(*) FROM o_j WHERE reason IS NOT NULL) AS rows_quarantined,
       (SELECT COUNT(*) FROM o_ok) AS rows_loaded
UNION ALL
SELECT 'order_items' AS table_name,
       (SELECT COUNT(*) FROM order_items) AS rows_read,
       (SELECT COUNT(*) FROM order_items) - (SELECT COUNT(*) FROM i_d) AS repeats_dropped,
       (SELECT COUNT(*) FROM i_j WHERE reason IS NOT NULL) AS rows_quarantined,
       (SELECT COUNT(*) FROM i_ok) AS rows_loaded
