SELECT customer_id,
    (SELECT max(order_date) FROM order_fact o WHERE o.customer_id = c.customer_id) AS last_order_date,
    count(coalesce(customer_name, customer_email, customer_phone)) AS version_rows,
    (
        SELECT count(coalesce(s.customer_name, s.customer_email, s.customer_phone))
        FROM stg_customer_data s WHERE s.customer_id = c.customer_id
    ) AS staged_rows,
    (
        SELECT count(coalesce(shipping_address, billing_address)) FROM order_fact o WHERE o.customer_id = c.customer_id
    ) AS order_rows
FROM customer_dim c
WHERE customer_id IS NOT NULL
    AND NOT EXISTS (FROM stg_order_data WHERE order_customer_id = c.customer_id)
    AND NOT EXISTS (
        FROM order_fact o WHERE o.customer_id = c.customer_id AND coalesce(order_date >= '2024-01-01', true)
    )
GROUP BY customer_id
HAVING min(start_date) < '2024-01-01'
