WITH winners AS (
    SELECT * EXCLUDE (dw_created_date) FROM stg_customer_data
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY dw_created_date DESC, customer_name DESC, customer_email DESC, customer_phone DESC
    ) = 1
),
after_closing AS (
    SELECT * FROM customer_dim d
    WHERE NOT (current_flag AND end_date IS NULL AND EXISTS (FROM winners w WHERE w.customer_id = d.customer_id))
    UNION ALL
    SELECT winners.*, start_date, TIMESTAMP '2024-07-01', false
    FROM winners JOIN customer_dim USING (customer_id)
    WHERE current_flag AND end_date IS NULL
),
added AS (
    SELECT winners.* FROM winners LEFT JOIN after_closing USING (customer_id) WHERE current_flag IS NOT TRUE
    UNION ALL
    SELECT * EXCLUDE (dw_created_date) FROM stg_customer_data WHERE customer_id IS NULL
)
SELECT * FROM after_closing
UNION ALL
SELECT *, TIMESTAMP '2024-07-01', NULL, true FROM added
