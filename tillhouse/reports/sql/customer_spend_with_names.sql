SELECT customer_id, customer_name, sum(try_cast(total_price AS DECIMAL(18, 6)))::DOUBLE AS average_order_value
FROM (SELECT DISTINCT customer_id, customer_name FROM customer_dim) LEFT JOIN order_fact USING (customer_id)
GROUP BY ALL
ORDER BY 1 NULLS FIRST
