-- parse_customer_batches: the expected result of the parse_customer_batches check, in DuckDB SQL.
WITH t AS (SELECT DISTINCT batch_id, received_at, target, seq, fields FROM insert_batches)
SELECT batch_id, seq, received_at,
  CASE WHEN len(fields) = 5 AND (CASE WHEN fields[1] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[1], '-?[0-9]+') THEN 'unparsable' WHEN TRY_CAST(fields[1] AS BIGINT) IS NULL THEN 'out_of_range' END) IS NULL THEN TRY_CAST(fields[1] AS BIGINT) END AS customer_id,
  CASE WHEN len(fields) = 5 THEN fields[2] END AS customer_name,
  CASE WHEN len(fields) = 5 THEN fields[3] END AS city,
  CASE WHEN len(fields) = 5 THEN fields[4] END AS state,
  CASE WHEN len(fields) = 5 AND (CASE WHEN fields[5] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(fields[5] AS DATE) IS NULL THEN 'unparsable' END) IS NULL THEN TRY_CAST(fields[5] AS DATE) END AS signup_date,
  COALESCE((len(fields) = 5 AND (CASE WHEN fields[1] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[1], '-?[0-9]+') THEN 'unparsable' WHEN TRY_CAST(fields[1] AS BIGINT) IS NULL THEN 'out_of_range' END) IS NULL AND (CASE WHEN length(fields[2]) > 50 THEN 'too_long' END) IS NULL AND (CASE WHEN length(fields[3]) > 50 THEN 'too_long' END) IS NULL AND (CASE WHEN length(fields[4]) > 50 THEN 'too_long' END) IS NULL AND (CASE WHEN fields[5] IS NULL THEN NULL WHEN NOT regexp_full_match(fields[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(fields[5] AS DATE) IS NULL THEN 'unparsable' END) IS NULL), false) AS valid
FROM t WHERE target = 'customers'
