WITH fitting AS (
    SELECT o.customer_id, o.order_date, d.customer_name, d.customer_email, d.start_date AS version_start
    FROM (SELECT DISTINCT customer_id, order_date FROM order_fact) o
    JOIN customer_dim d ON d.customer_id = o.customer_id
    WHERE d.start_date <= o.order_date AND (d.end_date IS NULL OR d.end_date > o.order_date)
    QUALIFY row_number() OVER (
        PARTITION BY o.customer_id, o.order_date
        ORDER BY d.start_date DESC, d.customer_name DESC, d.customer_email DESC
    ) = 1
)
SELECT order_fact_id, order_id, customer_id, order_date, customer_name, customer_email, version_start
FROM order_fact LEFT JOIN fitting USING (customer_id, order_date)
