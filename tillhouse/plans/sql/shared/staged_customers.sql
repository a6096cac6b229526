accepted_customers AS (
    SELECT nullif(COLUMNS('^customer_'), 'nan'), dw_created_date FROM stg_customer_data WHERE customer_id <> 'nan'
),
