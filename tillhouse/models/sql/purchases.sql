SELECT DISTINCT customer_id, product_id, order_date < '2024-04-01' AS is_early
FROM order_fact JOIN order_items_fact USING (order_id)
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
