-- parse_order_item_batches: the expected result of the parse_order_item_batches check, in DuckDB SQL.
WITH t AS (SELECT DISTINCT batch_id, received_at, target, seq, fields FROM insert_batches)
SELECT batch_id, seq, received_at,
  CASE WHEN len(fields) = 4 AND (CASE WHEN fields[1] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[1], '-?[0-9]+') THEN 'unparsable' WHEN TRY_CAST(fields[1] AS BIGINT) IS NULL THEN 'out_of_range' END) IS NULL THEN TRY_CAST(fields[1] AS BIGINT) END AS order_item_id,
  CASE WHEN len(fields) = 4 AND (CASE WHEN fields[2] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[2], '-?[0-9]+') THEN 'unparsable' WHEN TRY_CAST(fields[2] AS BIGINT) IS NULL THEN 'out_of_range' END) IS NULL THEN TRY_CAST(fields[2] AS BIGINT) END AS order_id,
  CASE WHEN len(fields) = 4 AND (CASE WHEN fields[3] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[3], '-?[0-9]+') THEN 'unparsable' WHEN TRY_CAST(fields[3] AS BIGINT) IS NULL THEN 'out_of_range' END) IS NULL THEN TRY_CAST(fields[3] AS BIGINT) END AS product_id,
  CASE WHEN len(fields) = 4 AND (CASE WHEN fields[4] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[4], '-?[0-9]+') THEN 'unparsable' WHEN TRY_CAST(fields[4] AS INTEGER) IS NULL THEN 'out_of_range' END) IS NULL THEN TRY_CAST(fields[4] AS INTEGER) END AS quantity,
  COALESCE((len(fields) = 4 AND (CASE WHEN fields[1] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[1], '-?[0-9]+') THEN 'unparsable' WHEN TRY_CAST(fields[1] AS BIGINT) IS NULL THEN 'out_of_range' END) IS NULL AND (CASE WHEN fields[2] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[2], '-?[0-9]+') THEN 'unparsable' WHEN TRY_CAST(fields[2] AS BIGINT) IS NULL THEN 'out_of_range' END) IS NULL AND (CASE WHEN fields[3] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[3], '-?[0-9]+') THEN 'unparsable' WHEN TRY_CAST(fields[3] AS BIGINT) IS NULL THEN 'out_of_range' END) IS NULL AND (CASE WHEN fields[4] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[4], '-?[0-9]+') THEN 'unparsable' WHEN TRY_CAST(fields[4] AS INTEGER) IS NULL THEN 'out_of_range' END) IS NULL), false) AS valid
FROM t WHERE target = 'order_items'
