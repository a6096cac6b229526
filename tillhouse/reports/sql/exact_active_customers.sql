WITH used AS (SELECT customer_id, order_date::DATE AS ordered_on FROM order_fact WHERE customer_id IS NOT NULL),
days AS (SELECT unnest(generate_series(min(ordered_on), max(ordered_on), INTERVAL 1 DAY))::DATE AS order_day FROM used)
SELECT order_day, count(customer_id) AS order_count, count(DISTINCT customer_id) AS active_customers
FROM days LEFT JOIN used ON ordered_on BETWEEN order_day - 29 AND order_day
GROUP BY order_day
ORDER BY order_day
