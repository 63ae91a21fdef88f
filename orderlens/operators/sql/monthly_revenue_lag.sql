-- monthly_revenue_lag: the expected result of the monthly_revenue_lag report, in DuckDB SQL.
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
monthly AS (
  SELECT month, CAST(SUM(amount) AS DECIMAL(24,2)) AS revenue
  FROM lines GROUP BY month
),
lagged AS (
  SELECT month, revenue,
         LAG(revenue) OVER (ORDER BY month ASC NULLS FIRST) AS prev_month_revenue
  FROM monthly
)
SELECT month, revenue, prev_month_revenue FROM lagged ORDER BY month ASC NULLS FIRST
