-- future_dated_orders: the expected result of the future_dated_orders report, in DuckDB SQL.
WITH fut AS (
  SELECT DISTINCT order_id, customer_id, order_date FROM order_headers
  WHERE order_date > DATE '2025-01-01'
),
l AS (
  SELECT i.order_id, COUNT(*) AS n
  FROM (SELECT DISTINCT * FROM order_items) i
  WHERE i.product_id IN (SELECT product_id FROM products)
  GROUP BY i.order_id
)
SELECT f.order_id, f.customer_id, f.order_date,
       CAST(date_diff('day', DATE '2025-01-01', f.order_date) AS INTEGER) AS days_ahead,
       COALESCE(l.n, 0) AS n_lines
FROM fut f LEFT JOIN l ON f.order_id = l.order_id
