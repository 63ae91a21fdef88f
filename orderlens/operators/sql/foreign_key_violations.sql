-- foreign_key_violations: the expected result of the foreign_key_violations report, in DuckDB SQL.
SELECT 'order_headers.customer_id' AS relation, c.order_id AS child_key, c.customer_id AS fk_value, COUNT(*) AS n_rows
FROM order_headers c
WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
GROUP BY c.order_id, c.customer_id
UNION ALL
SELECT 'order_items.order_id' AS relation, c.order_item_id AS child_key, c.order_id AS fk_value, COUNT(*) AS n_rows
FROM order_items c
WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers p WHERE p.order_id = c.order_id)
GROUP BY c.order_item_id, c.order_id
UNION ALL
SELECT 'order_items.product_id' AS relation, c.order_item_id AS child_key, c.product_id AS fk_value, COUNT(*) AS n_rows
FROM order_items c
WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
GROUP BY c.order_item_id, c.product_id
