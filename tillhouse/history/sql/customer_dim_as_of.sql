SELECT customer_id, customer_name, customer_email, customer_phone, start_date,
    count(*) OVER (PARTITION BY customer_id) AS valid_rows
FROM customer_dim
WHERE customer_id IS NOT NULL AND start_date <= '2024-01-01' AND (end_date IS NULL OR end_date > '2024-01-01')
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY start_date DESC, customer_name DESC, customer_email DESC, customer_phone DESC
) = 1
