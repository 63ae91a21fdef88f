-- average_order_value_by_month: the expected result of the average_order_value_by_month report, in DuckDB SQL.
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
s AS (
  SELECT month,
         COUNT(DISTINCT order_id) AS n_orders,
         COUNT(DISTINCT customer_id) AS n_buyers,
         CAST(SUM(amount) AS DECIMAL(24,2)) AS revenue
  FROM lines GROUP BY month
)
SELECT month, n_orders, n_buyers, revenue,
       CAST(sign(CAST(revenue * 100 AS HUGEINT)) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + n_orders) // nullif(2 * n_orders, 0)) / 100.0 AS DECIMAL(38,2)) AS avg_order_value,
       CAST(sign(CAST(revenue * 100 AS HUGEINT)) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + n_buyers) // nullif(2 * n_buyers, 0)) / 100.0 AS DECIMAL(38,2)) AS revenue_per_buyer
FROM s
