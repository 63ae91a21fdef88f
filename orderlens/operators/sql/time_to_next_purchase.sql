-- time_to_next_purchase: the expected result of that report, in DuckDB SQL.
WITH items AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_items),
orders AS (SELECT DISTINCT order_id, customer_id, order_date FROM order_headers),
prods AS (SELECT DISTINCT product_id, price FROM products),
cust AS (SELECT DISTINCT customer_id, TRUE AS registered FROM customers),
lines AS (
  SELECT i.order_id, o.customer_id, o.order_date, CAST(p.price * i.quantity AS DECIMAL(24,2)) AS amount, registered
  FROM items i JOIN orders o USING (order_id) JOIN prods p USING (product_id) LEFT JOIN cust USING (customer_id)
),
days AS (SELECT DISTINCT customer_id, order_date FROM lines WHERE registered AND order_date <= DATE '2024-09-30'),
cases AS (
  SELECT len(d) > 1 AS ended, CAST(coalesce(d[2], DATE '2024-09-30') - d[1] AS INTEGER) AS n_days
  FROM (SELECT list_sort(list(order_date)) AS d FROM days GROUP BY customer_id)
),
ends AS (SELECT n_days, count(*) AS n_returned FROM cases WHERE ended GROUP BY n_days),
risks AS (SELECT e.n_days, (SELECT count(*) FROM cases c WHERE c.n_days >= e.n_days) AS n_at_risk, n_returned FROM ends e)
SELECT *, product(1 - n_returned / n_at_risk) OVER (ORDER BY n_days) AS share_not_returned FROM risks
