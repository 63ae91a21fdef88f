-- rfm_score_grid: the expected result of the rfm_score_grid report, in DuckDB SQL.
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
rfm_base AS (
  SELECT customer_id, customer_name,
         CAST(date_diff('day', MAX(order_date), DATE '2025-01-01') AS INTEGER) AS recency,
         COUNT(DISTINCT order_id) AS frequency,
         CAST(SUM(amount) AS DECIMAL(24,2)) AS monetary
  FROM clines GROUP BY customer_id, customer_name
),
rfm_scores AS (
  SELECT *,
         CAST(NTILE(4) OVER (ORDER BY recency ASC NULLS FIRST, customer_id) AS INTEGER) AS r_score,
         CAST(NTILE(4) OVER (ORDER BY frequency DESC NULLS LAST, customer_id) AS INTEGER) AS f_score,
         CAST(NTILE(4) OVER (ORDER BY monetary DESC NULLS LAST, customer_id) AS INTEGER) AS m_score
  FROM rfm_base
)
SELECT r_score, f_score, m_score, COUNT(*) AS n_customers,
       CAST(SUM(monetary) AS DECIMAL(24,2)) AS total_monetary
FROM rfm_scores GROUP BY r_score, f_score, m_score
