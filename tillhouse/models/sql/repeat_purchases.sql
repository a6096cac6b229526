SELECT customer_id, bool_or(order_date >= '2024-03-01' AND order_date < '2024-05-30') AS ordered_again
FROM order_fact
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING min(order_date) < '2024-03-01'
