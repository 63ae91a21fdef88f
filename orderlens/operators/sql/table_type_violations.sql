-- table_type_violations: the expected result of the table_type_violations report, in DuckDB SQL.
SELECT DISTINCT * FROM (
SELECT 'customers' AS table_name, customer_id AS key_value, 'customer_name' AS column_name, 'too_long' AS reason,
       CAST(length(customer_name) AS INTEGER) AS n_chars
FROM customers WHERE length(customer_name) > 50
UNION ALL
SELECT 'customers' AS table_name, customer_id AS key_value, 'city' AS column_name, 'too_long' AS reason,
       CAST(length(city) AS INTEGER) AS n_chars
FROM customers WHERE length(city) > 50
UNION ALL
SELECT 'customers' AS table_name, customer_id AS key_value, 'state' AS column_name, 'too_long' AS reason,
       CAST(length(state) AS INTEGER) AS n_chars
FROM customers WHERE length(state) > 50
UNION ALL
SELECT 'products' AS table_name, product_id AS key_value, 'product_name' AS column_name, 'too_long' AS reason,
       CAST(length(product_name) AS INTEGER) AS n_chars
FROM products WHERE length(product_name) > 50
UNION ALL
SELECT 'products' AS table_name, product_id AS key_value, 'category' AS column_name, 'too_long' AS reason,
       CAST(length(category) AS INTEGER) AS n_chars
FROM products WHERE length(category) > 50
) v
