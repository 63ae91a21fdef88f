WITH tuples AS (
    SELECT DISTINCT ON (batch_id, seq) batch_id, seq, received_at, fields
    FROM insert_batches
    WHERE target = 'customers' AND len(fields) = 5
),
told AS (
    SELECT TRY_CAST(fields[1] AS BIGINT) AS customer_id, fields[2] AS customer_name, fields[3] AS city,
           fields[4] AS state, received_at, batch_id, seq
    FROM tuples
    WHERE regexp_full_match(fields[1], '-?[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL
      AND coalesce(length(fields[2]), 0) <= 50 AND coalesce(length(fields[3]), 0) <= 50
      AND coalesce(length(fields[4]), 0) <= 50
      AND (fields[5] IS NULL OR (regexp_full_match(fields[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                 AND TRY_CAST(fields[5] AS DATE) IS NOT NULL))
    UNION ALL
    SELECT DISTINCT customer_id, customer_name, city, state, NULL, NULL, NULL FROM customers
),
last_told AS (
    SELECT * FROM told
    QUALIFY row_number() OVER (PARTITION BY customer_id, received_at ORDER BY batch_id DESC, seq DESC) = 1
),
compared AS (
    SELECT *, row_number() OVER w AS n, lag(customer_name) OVER w AS name_before, lag(city) OVER w AS city_before,
           lag(state) OVER w AS state_before
    FROM last_told
    WINDOW w AS (PARTITION BY customer_id ORDER BY received_at NULLS FIRST)
)
SELECT customer_id, customer_name, city, state, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY customer_id ORDER BY received_at NULLS FIRST) AS valid_to
FROM compared
WHERE n = 1 OR customer_name IS DISTINCT FROM name_before OR city IS DISTINCT FROM city_before
   OR state IS DISTINCT FROM state_before
