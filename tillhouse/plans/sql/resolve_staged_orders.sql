WITH
-- include staged_orders
SELECT order_id, dw_created_date,
    (
        SELECT any_value(customer_id) FROM customer_dim d
        WHERE d.customer_id = order_customer_id AND d.current_flag AND d.end_date IS NULL
    ) AS customer_id,
    (SELECT count(*) FROM customer_dim d WHERE d.customer_id = order_customer_id) AS customer_versions,
    order_total_price AS total_price, order_at AS order_date, delivery_at AS delivery_date,
    payment_at AS payment_date, shipping_at AS shipping_date, p.value_id AS payment_method_id,
    m.value_id AS shipping_method_id, s.value_id AS shipping_status_id, o.value_id AS order_status_id
FROM dated_orders
LEFT JOIN value_dims p ON p.dim_name = 'payment_method' AND p.dim_value = order_payment_method
LEFT JOIN value_dims m ON m.dim_name = 'shipping_method' AND m.dim_value = order_shipping_method
LEFT JOIN value_dims s ON s.dim_name = 'shipping_status' AND s.dim_value = order_shipping_status
LEFT JOIN value_dims o ON o.dim_name = 'order_status' AND o.dim_value = order_status
