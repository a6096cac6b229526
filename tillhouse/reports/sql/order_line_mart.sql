WITH headers AS (
    SELECT order_id, order_date, customer_id, payment_method_id FROM order_fact
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY order_date DESC, customer_id DESC, payment_method_id DESC
    ) = 1
),
names AS (
    SELECT customer_id, customer_name FROM customer_dim
    WHERE current_flag AND end_date IS NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, customer_name DESC) = 1
),
categories AS (SELECT product_id, max(product_category) AS product_category FROM product_dim GROUP BY product_id)
SELECT order_id, product_id, order_quantity,
    CASE WHEN isfinite(order_item_price) THEN order_quantity * order_item_price END AS line_amount,
    order_date, customer_id, customer_name, dim_value AS payment_method, product_category
FROM order_items_fact
LEFT JOIN headers USING (order_id)
LEFT JOIN names USING (customer_id)
LEFT JOIN categories USING (product_id)
LEFT JOIN value_dims ON value_id = payment_method_id
