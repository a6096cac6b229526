SELECT *, count(*) OVER (PARTITION BY order_id) - 1 AS removed_rows
FROM (SELECT * REPLACE (CASE WHEN isfinite(total_price) THEN total_price END AS total_price) FROM order_fact)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY customer_id DESC, total_price DESC, order_date DESC, delivery_date DESC, payment_method_id DESC,
        payment_date DESC, shipping_method_id DESC, shipping_status_id DESC, shipping_date DESC, shipping_address DESC,
        billing_address DESC, payment_status DESC, order_fact_id
) = 1
