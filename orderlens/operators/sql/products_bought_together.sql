-- products_bought_together: the expected result of that report, in DuckDB SQL.
WITH items AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_items),
orders AS (SELECT DISTINCT order_id, customer_id, order_date FROM order_headers),
prods AS (SELECT DISTINCT product_id, price FROM products),
lines AS (
  SELECT i.order_id, o.customer_id, o.order_date, i.product_id, p.price, i.quantity
  FROM items i JOIN orders o USING (order_id) JOIN prods p USING (product_id)
),
baskets AS (SELECT DISTINCT order_id, product_id FROM lines),
holding AS (SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS n_baskets
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2
)
SELECT product_a, product_b, n_baskets,
       n_baskets * (SELECT COUNT(DISTINCT order_id) FROM baskets)::DOUBLE / (a.n * b.n) AS lift
FROM pairs JOIN holding a ON a.product_id = product_a JOIN holding b ON b.product_id = product_b
