-- revenue_by_region: the expected result of that report, in DuckDB SQL.
WITH items AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_items),
orders AS (SELECT DISTINCT order_id, customer_id, order_date FROM order_headers),
prods AS (SELECT DISTINCT product_id, price FROM products),
lines AS (
  SELECT i.order_id, o.customer_id, o.order_date, i.product_id, p.price, i.quantity
  FROM items i JOIN orders o USING (order_id) JOIN prods p USING (product_id)
),
cust AS (SELECT DISTINCT customer_id, state, city FROM customers),
placed AS (SELECT l.*, c.state, c.city FROM lines l JOIN cust c USING (customer_id)),
levels AS (
  SELECT 'city' AS level, state, city, * EXCLUDE (state, city) FROM placed
  UNION ALL SELECT 'state', state, NULL, * EXCLUDE (state, city) FROM placed
  UNION ALL SELECT 'total', NULL, NULL, * EXCLUDE (state, city) FROM placed
)
SELECT level, state, city, COUNT(DISTINCT customer_id) AS n_customers, COUNT(DISTINCT order_id) AS n_orders,
       CAST(SUM(CAST(price * quantity AS DECIMAL(24,2))) AS DECIMAL(24,2)) AS revenue
FROM levels GROUP BY level, state, city
