-- monthly_revenue_at_sale_price: the expected result of that report, in DuckDB SQL.
WITH items AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_items),
orders AS (SELECT DISTINCT order_id, customer_id, order_date FROM order_headers),
prods AS (SELECT DISTINCT product_id, price FROM products),
lines AS (
  SELECT i.order_id, o.customer_id, o.order_date, i.product_id, p.price, i.quantity
  FROM items i JOIN orders o USING (order_id) JOIN prods p USING (product_id)
),
changes AS (SELECT DISTINCT product_id, valid_from, price AS sale_price FROM price_changes WHERE price IS NOT NULL),
priced AS (
  SELECT l.*, coalesce(c.sale_price, l.price) AS sale_price
  FROM lines l ASOF LEFT JOIN changes c ON l.product_id = c.product_id AND l.order_date >= c.valid_from
),
months AS (
  SELECT strftime(order_date, '%Y-%m') AS month,
         CAST(SUM(CAST(sale_price * quantity AS DECIMAL(24,2))) AS DECIMAL(24,2)) AS revenue_at_sale,
         CAST(SUM(CAST(price * quantity AS DECIMAL(24,2))) AS DECIMAL(24,2)) AS revenue_at_catalogue
  FROM priced GROUP BY 1
)
SELECT *, revenue_at_sale - revenue_at_catalogue AS price_effect FROM months ORDER BY month ASC NULLS FIRST
