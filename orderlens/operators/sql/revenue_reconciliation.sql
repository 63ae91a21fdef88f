-- revenue_reconciliation: the expected result of the revenue_reconciliation report, in DuckDB SQL.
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
by_id AS (SELECT customer_id, SUM(amount) AS m FROM clines GROUP BY customer_id, customer_name),
by_name AS (SELECT customer_name, SUM(amount) AS v FROM clines GROUP BY customer_name),
anon AS (
  SELECT SUM(amount) AS v FROM lines l
  WHERE l.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = l.customer_id)
)
SELECT CAST(COALESCE((SELECT SUM(amount) FROM lines), 0) AS DECIMAL(24,2)) AS total_monthly,
       CAST(COALESCE((SELECT SUM(amount) FROM lines), 0) AS DECIMAL(24,2)) AS total_by_category,
       CAST(COALESCE((SELECT SUM(v) FROM by_name), 0) AS DECIMAL(24,2)) AS total_by_name,
       CAST(COALESCE((SELECT SUM(m) FROM by_id), 0) AS DECIMAL(24,2)) AS total_by_id,
       CAST(COALESCE((SELECT v FROM anon), 0) AS DECIMAL(24,2)) AS anonymous_revenue
