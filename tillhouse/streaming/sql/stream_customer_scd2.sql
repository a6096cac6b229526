WITH
-- include staged_customers
states AS (
    SELECT * FROM accepted_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, dw_created_date ORDER BY customer_name DESC, customer_email DESC, customer_phone DESC
    ) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY lag([customer_name, customer_email, customer_phone])
        OVER (PARTITION BY customer_id ORDER BY dw_created_date)
        IS DISTINCT FROM [customer_name, customer_email, customer_phone]
)
SELECT customer_id, customer_name, customer_email, customer_phone, dw_created_date AS start_date,
    lead(dw_created_date) OVER (PARTITION BY customer_id ORDER BY dw_created_date) AS end_date,
    end_date IS NULL AS current_flag
FROM changes
