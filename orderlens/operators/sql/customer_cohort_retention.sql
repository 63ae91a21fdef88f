-- customer_cohort_retention: the expected result of the customer_cohort_retention report, in DuckDB SQL.
WITH items AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_items),
orders AS (SELECT DISTINCT order_id, customer_id, order_date FROM order_headers),
prods AS (SELECT DISTINCT product_id, product_name, category, price FROM products),
lines AS (
  SELECT i.order_item_id, i.order_id, o.customer_id, o.order_date,
         strftime(o.order_date, '%Y-%m') AS month,
         i.product_id, p.product_name, p.category, p.price, i.quantity,
         CAST(p.price * i.quantity AS DECIMAL(24,2)) AS amount
  FROM items i
  JOIN orders o ON i.order_id = o.order_id
  JOIN prods p ON i.product_id = p.product_id
),
cust AS (SELECT DISTINCT customer_id, customer_name FROM customers),
clines AS (
  SELECT l.*, c.customer_name
  FROM lines l JOIN cust c ON l.customer_id = c.customer_id
),
act AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM clines WHERE order_date IS NOT NULL),
firsts AS (SELECT customer_id, MIN(m) AS cohort FROM act GROUP BY customer_id),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM firsts GROUP BY cohort),
per AS (
  SELECT f.cohort, CAST(date_diff('month', f.cohort, a.m) AS INTEGER) AS months_since, COUNT(*) AS n_active
  FROM act a JOIN firsts f USING (customer_id)
  GROUP BY 1, 2
)
SELECT strftime(p.cohort, '%Y-%m') AS cohort_month, p.months_since, s.cohort_size, p.n_active,
       CAST(sign(CAST(p.n_active * 10000 AS HUGEINT)) * ((2 * abs(CAST(p.n_active * 10000 AS HUGEINT)) + s.cohort_size) // nullif(2 * s.cohort_size, 0)) / 100.0 AS DECIMAL(38,2)) AS retention_percent
FROM per p JOIN sizes s USING (cohort)
