-- batch_type_violations: the expected result of the batch_type_violations check, in DuckDB SQL.
WITH t AS (SELECT DISTINCT batch_id, received_at, target, seq, fields FROM insert_batches)
SELECT * FROM (
SELECT batch_id, seq, target, CAST(NULL AS VARCHAR) AS column_name, 'arity' AS reason
FROM t WHERE target = 'customers' AND len(fields) <> 5
UNION ALL
SELECT batch_id, seq, target, 'customer_id' AS column_name, CASE WHEN fields[1] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[1], '-?[0-9]+') THEN 'unparsable' WHEN TRY_CAST(fields[1] AS BIGINT) IS NULL THEN 'out_of_range' END AS reason
FROM t WHERE target = 'customers' AND len(fields) = 5
UNION ALL
SELECT batch_id, seq, target, 'customer_name' AS column_name, CASE WHEN length(fields[2]) > 50 THEN 'too_long' END AS reason
FROM t WHERE target = 'customers' AND len(fields) = 5
UNION ALL
SELECT batch_id, seq, target, 'city' AS column_name, CASE WHEN length(fields[3]) > 50 THEN 'too_long' END AS reason
FROM t WHERE target = 'customers' AND len(fields) = 5
UNION ALL
SELECT batch_id, seq, target, 'state' AS column_name, CASE WHEN length(fields[4]) > 50 THEN 'too_long' END AS reason
FROM t WHERE target = 'customers' AND len(fields) = 5
UNION ALL
SELECT batch_id, seq, target, 'signup_date' AS column_name, CASE WHEN fields[5] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(fields[5] AS DATE) IS NULL THEN 'unparsable' END AS reason
FROM t WHERE target = 'customers' AND len(fields) = 5
UNION ALL
SELECT batch_id, seq, target, CAST(NULL AS VARCHAR) AS column_name, 'arity' AS reason
FROM t WHERE target = 'products' AND len(fields) <> 4
UNION ALL
SELECT batch_id, seq, target, 'product_id' AS column_name, CASE WHEN fields[1] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[1], '-?[0-9]+') THEN 'unparsable' WHEN TRY_CAST(fields[1] AS BIGINT) IS NULL THEN 'out_of_range' END AS reason
FROM t WHERE target = 'products' AND len(fields) = 4
UNION ALL
SELECT batch_id, seq, target, 'product_name' AS column_name, CASE WHEN length(fields[2]) > 50 THEN 'too_long' END AS reason
FROM t WHERE target = 'products' AND len(fields) = 4
UNION ALL
SELECT batch_id, seq, target, 'category' AS column_name, CASE WHEN length(fields[3]) > 50 THEN 'too_long' END AS reason
FROM t WHERE target = 'products' AND len(fields) = 4
UNION ALL
SELECT batch_id, seq, target, 'price' AS column_name, CASE WHEN fields[4] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[4], '-?[0-9]+([.][0-9]{1,2})?') THEN 'unparsable' WHEN NOT regexp_full_match(fields[4], '-?[0-9]{1,10}([.][0-9]{1,2})?') THEN 'out_of_range' END AS reason
FROM t WHERE target = 'products' AND len(fields) = 4
UNION ALL
SELECT batch_id, seq, target, CAST(NULL AS VARCHAR) AS column_name, 'arity' AS reason
FROM t WHERE target = 'orders' AND len(fields) <> 3
UNION ALL
SELECT batch_id, seq, target, 'order_id' AS column_name, CASE WHEN fields[1] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[1], '-?[0-9]+') THEN 'unparsable' WHEN TRY_CAST(fields[1] AS BIGINT) IS NULL THEN 'out_of_range' END AS reason
FROM t WHERE target = 'orders' AND len(fields) = 3
UNION ALL
SELECT batch_id, seq, target, 'customer_id' AS column_name, CASE WHEN fields[2] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[2], '-?[0-9]+') THEN 'unparsable' WHEN TRY_CAST(fields[2] AS BIGINT) IS NULL THEN 'out_of_range' END AS reason
FROM t WHERE target = 'orders' AND len(fields) = 3
UNION ALL
SELECT batch_id, seq, target, 'order_date' AS column_name, CASE WHEN fields[3] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(fields[3] AS DATE) IS NULL THEN 'unparsable' END AS reason
FROM t WHERE target = 'orders' AND len(fields) = 3
UNION ALL
SELECT batch_id, seq, target, CAST(NULL AS VARCHAR) AS column_name, 'arity' AS reason
FROM t WHERE target = 'order_items' AND len(fields) <> 4
UNION ALL
SELECT batch_id, seq, target, 'order_item_id' AS column_name, CASE WHEN fields[1] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[1], '-?[0-9]+') THEN 'unparsable' WHEN TRY_CAST(fields[1] AS BIGINT) IS NULL THEN 'out_of_range' END AS reason
FROM t WHERE target = 'order_items' AND len(fields) = 4
UNION ALL
SELECT batch_id, seq, target, 'order_id' AS column_name, CASE WHEN fields[2] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[2], '-?[0-9]+') THEN 'unparsable' WHEN TRY_CAST(fields[2] AS BIGINT) IS NULL THEN 'out_of_range' END AS reason
FROM t WHERE target = 'order_items' AND len(fields) = 4
UNION ALL
SELECT batch_id, seq, target, 'product_id' AS column_name, CASE WHEN fields[3] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[3], '-?[0-9]+') THEN 'unparsable' WHEN TRY_CAST(fields[3] AS BIGINT) IS NULL THEN 'out_of_range' END AS reason
FROM t WHERE target = 'order_items' AND len(fields) = 4
UNION ALL
SELECT batch_id, seq, target, 'quantity' AS column_name, CASE WHEN fields[4] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[4], '-?[0-9]+') THEN 'unparsable' WHEN TRY_CAST(fields[4] AS INTEGER) IS NULL THEN 'out_of_range' END AS reason
FROM t WHERE target = 'order_items' AND len(fields) = 4
) v WHERE reason IS NOT NULL
