-- include staged_orders
resolved_orders AS (
    SELECT order_id,
        CASE
            WHEN order_customer_id IN (SELECT customer_id FROM customer_dim WHERE current_flag AND end_date IS NULL)
            THEN order_customer_id
        END AS customer_id,
        order_total_price AS total_price, order_at AS order_date, delivery_at AS delivery_date,
        p.value_id AS payment_method_id, payment_at AS payment_date, m.value_id AS shipping_method_id,
        s.value_id AS shipping_status_id, shipping_at AS shipping_date
    FROM order_winners
    LEFT JOIN value_dims p ON p.dim_name = 'payment_method' AND p.dim_value = order_payment_method
    LEFT JOIN value_dims m ON m.dim_name = 'shipping_method' AND m.dim_value = order_shipping_method
    LEFT JOIN value_dims s ON s.dim_name = 'shipping_status' AND s.dim_value = order_shipping_status
),
