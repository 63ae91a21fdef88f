-- customer_lifetime_value: the expected result of the customer_lifetime_value report, in DuckDB SQL.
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
)
SELECT customer_name, CAST(SUM(amount) AS DECIMAL(24,2)) AS lifetime_value
FROM clines GROUP BY customer_name
ORDER BY lifetime_value DESC NULLS LAST
