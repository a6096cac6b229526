WITH
-- include staged_customers
customer_loads AS (
    SELECT *, TIMESTAMP '2024-07-01' AS load_day FROM accepted_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY dw_created_date DESC, customer_name DESC, customer_email DESC, customer_phone DESC
    ) = 1
),
-- include customer_versions
SELECT * FROM customer_versions
