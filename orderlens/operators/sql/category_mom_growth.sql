-- category_mom_growth: the expected result of the category_mom_growth report, in DuckDB SQL.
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
mc AS (
  SELECT month, category, CAST(SUM(amount) AS DECIMAL(24,2)) AS revenue
  FROM lines GROUP BY month, category
),
lagged AS (
  SELECT category, month, revenue,
         LAG(revenue) OVER (PARTITION BY category ORDER BY month ASC NULLS FIRST) AS prev_month_revenue
  FROM mc
)
SELECT category, month, revenue, prev_month_revenue,
       CAST(sign(CAST((revenue - prev_month_revenue) * 100 AS HUGEINT)) * sign(CAST(prev_month_revenue * 100 AS HUGEINT)) * ((20000 * abs(CAST((revenue - prev_month_revenue) * 100 AS HUGEINT)) + abs(CAST(prev_month_revenue * 100 AS HUGEINT))) // nullif(2 * abs(CAST(prev_month_revenue * 100 AS HUGEINT)), 0)) / 100.0 AS DECIMAL(38,2)) AS mom_growth_percent
FROM lagged
