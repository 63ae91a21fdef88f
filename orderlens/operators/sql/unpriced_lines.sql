-- unpriced_lines: the expected result of the unpriced_lines report, in DuckDB SQL.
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
)
SELECT order_item_id, order_id, product_id, price, quantity,
       CASE WHEN price IS NULL THEN 'no_price'
            WHEN quantity IS NULL THEN 'no_quantity'
            WHEN amount = 0 THEN 'zero'
            ELSE 'negative_quantity' END AS reason
FROM lines
WHERE amount IS NULL OR amount = 0 OR quantity < 0
