-- customer_buying_spells: the expected result of that report, in DuckDB SQL.
WITH items AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_items),
orders AS (SELECT DISTINCT order_id, customer_id, order_date FROM order_headers),
prods AS (SELECT DISTINCT product_id, price FROM products),
cust AS (SELECT DISTINCT customer_id, TRUE AS registered FROM customers),
lines AS (
  SELECT i.order_id, o.customer_id, o.order_date, CAST(p.price * i.quantity AS DECIMAL(24,2)) AS amount, registered
  FROM items i JOIN orders o USING (order_id) JOIN prods p USING (product_id) LEFT JOIN cust USING (customer_id)
),
gaps AS (
  SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) > 60 AS starts
  FROM lines WHERE registered AND order_date IS NOT NULL
),
numbered AS (SELECT *, sum(coalesce(starts, FALSE)::INT) OVER (PARTITION BY customer_id ORDER BY order_date) AS spell FROM gaps)
SELECT customer_id, min(order_date) AS first_day, max(order_date) AS last_day, count(DISTINCT order_id) AS n_orders,
       CAST(sum(amount) AS DECIMAL(24,2)) AS spend
FROM numbered GROUP BY customer_id, spell
