WITH labelled AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, p.dim_value AS payment_method,
        s.dim_value AS shipping_method, customer_id, total_price
    FROM order_fact
    LEFT JOIN value_dims p ON p.value_id = payment_method_id
    LEFT JOIN value_dims s ON s.value_id = shipping_method_id
)
SELECT grouping(order_month, payment_method, shipping_method)::INT AS rolled_up,
    order_month, payment_method, shipping_method, count(*) AS order_count,
    count(DISTINCT customer_id) AS customer_count, sum(try_cast(total_price AS DECIMAL(18, 6)))::DOUBLE AS revenue
FROM labelled
GROUP BY CUBE (order_month, payment_method, shipping_method)
HAVING count(*) > 0
