-- shared_customer_names: the expected result of the shared_customer_names report, in DuckDB SQL.
SELECT customer_name, COUNT(*) AS n_customers
FROM customers
WHERE customer_name IS NOT NULL
GROUP BY customer_name
HAVING COUNT(*) >= 2
