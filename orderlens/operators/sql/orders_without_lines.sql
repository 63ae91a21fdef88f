-- orders_without_lines: the expected result of the orders_without_lines report, in DuckDB SQL.
SELECT DISTINCT o.order_id, o.customer_id, o.order_date
FROM order_headers o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
