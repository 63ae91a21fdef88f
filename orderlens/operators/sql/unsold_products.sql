-- unsold_products: the expected result of the unsold_products report, in DuckDB SQL.
SELECT p.product_id, p.product_name, p.category, p.price
FROM products p
WHERE NOT EXISTS (
  SELECT 1 FROM order_items i JOIN order_headers o ON i.order_id = o.order_id
  WHERE i.product_id = p.product_id
)
