-- parse_product_batches: the expected result of the parse_product_batches check, in DuckDB SQL.
WITH t AS (SELECT DISTINCT batch_id, received_at, target, seq, fields FROM insert_batches)
SELECT batch_id, seq, received_at,
  CASE WHEN len(fields) = 4 AND (CASE WHEN fields[1] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[1], '-?[0-9]+') THEN 'unparsable' WHEN TRY_CAST(fields[1] AS BIGINT) IS NULL THEN 'out_of_range' END) IS NULL THEN TRY_CAST(fields[1] AS BIGINT) END AS product_id,
  CASE WHEN len(fields) = 4 THEN fields[2] END AS product_name,
  CASE WHEN len(fields) = 4 THEN fields[3] END AS category,
  CASE WHEN len(fields) = 4 AND (CASE WHEN fields[4] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[4], '-?[0-9]+([.][0-9]{1,2})?') THEN 'unparsable' WHEN NOT regexp_full_match(fields[4], '-?[0-9]{1,10}([.][0-9]{1,2})?') THEN 'out_of_range' END) IS NULL THEN TRY_CAST(fields[4] AS DECIMAL(12,2)) END AS price,
  COALESCE((len(fields) = 4 AND (CASE WHEN fields[1] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[1], '-?[0-9]+') THEN 'unparsable' WHEN TRY_CAST(fields[1] AS BIGINT) IS NULL THEN 'out_of_range' END) IS NULL AND (CASE WHEN length(fields[2]) > 50 THEN 'too_long' END) IS NULL AND (CASE WHEN length(fields[3]) > 50 THEN 'too_long' END) IS NULL AND (CASE WHEN fields[4] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[4], '-?[0-9]+([.][0-9]{1,2})?') THEN 'unparsable' WHEN NOT regexp_full_match(fields[4], '-?[0-9]{1,10}([.][0-9]{1,2})?') THEN 'out_of_range' END) IS NULL), false) AS valid
FROM t WHERE target = 'products'
