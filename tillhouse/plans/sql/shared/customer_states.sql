customer_states AS (
    SELECT * FROM (
        SELECT customer_id, nullif(COLUMNS('_(name|email|phone)$'), 'nan'), start_date, end_date
        FROM customer_dim
        WHERE customer_id IS NOT NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, start_date
        ORDER BY end_date DESC NULLS FIRST, customer_name DESC, customer_email DESC, customer_phone DESC
    ) = 1
),
