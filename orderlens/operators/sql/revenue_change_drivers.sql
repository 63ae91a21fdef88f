-- revenue_change_drivers: the expected result of that report, in DuckDB SQL.
WITH items AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_items),
orders AS (SELECT DISTINCT order_id, customer_id, order_date FROM order_headers),
prods AS (SELECT DISTINCT product_id, price FROM products),
cust AS (SELECT DISTINCT customer_id, TRUE AS registered FROM customers),
lines AS (
  SELECT i.order_id, o.customer_id, o.order_date, CAST(p.price * i.quantity AS DECIMAL(24,2)) AS amount, registered
  FROM items i JOIN orders o USING (order_id) JOIN prods p USING (product_id) LEFT JOIN cust USING (customer_id)
),
dated AS (SELECT *, strftime(order_date, '%Y-%m') AS month FROM lines WHERE order_date IS NOT NULL),
months AS (
  SELECT month, row_number() OVER (ORDER BY month) AS k, coalesce(sum(amount), 0) AS revenue,
         coalesce(sum(amount) FILTER (registered IS NULL), 0) AS others
  FROM dated GROUP BY month
),
spent AS (
  SELECT customer_id, k, coalesce(sum(amount), 0) AS spend FROM dated JOIN months USING (month) WHERE registered GROUP BY ALL
),
pairs AS (
  SELECT m.k, a.spend AS now, b.spend AS before, (SELECT min(k) FROM spent f WHERE f.customer_id = a.customer_id) AS first_k
  FROM months m JOIN spent a ON a.k = m.k LEFT JOIN spent b ON b.customer_id = a.customer_id AND b.k = m.k - 1
),
parts AS (
  SELECT k, sum(now) FILTER (first_k = k) AS new_customers, sum(now) FILTER (first_k < k AND before IS NULL) AS returned,
         sum(now - before) FILTER (now > before) AS grown, sum(now - before) FILTER (now < before) AS shrunk
  FROM pairs GROUP BY k
),
gone AS (SELECT b.k + 1 AS k, -sum(b.spend) AS lost FROM spent b ANTI JOIN spent a ON a.customer_id = b.customer_id AND a.k = b.k + 1 GROUP BY b.k)
SELECT month, CAST(revenue - lag(revenue, 1, 0) OVER (ORDER BY k) AS DECIMAL(24,2)) AS change,
       CAST(coalesce(new_customers, 0) AS DECIMAL(24,2)) AS new_customers, CAST(coalesce(returned, 0) AS DECIMAL(24,2)) AS returned,
       CAST(coalesce(grown, 0) AS DECIMAL(24,2)) AS grown, CAST(coalesce(shrunk, 0) AS DECIMAL(24,2)) AS shrunk,
       CAST(coalesce(lost, 0) AS DECIMAL(24,2)) AS lost,
       CAST(others - lag(others, 1, 0) OVER (ORDER BY k) AS DECIMAL(24,2)) AS unassigned
FROM months LEFT JOIN parts USING (k) LEFT JOIN gone USING (k)
