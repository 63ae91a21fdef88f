-- shared_product_names: the expected result of the shared_product_names report, in DuckDB SQL.
SELECT product_name, category,
       COUNT(DISTINCT product_id) AS n_products,
       MIN(price) AS min_price, MAX(price) AS max_price
FROM (SELECT DISTINCT product_id, product_name, category, price FROM products) p
GROUP BY product_name, category
HAVING COUNT(DISTINCT product_id) >= 2
