order_statuses AS (
    SELECT order_id, lower(trim(order_status, ' ')) AS status
    FROM (FROM order_archive UNION ALL BY NAME FROM stg_order_data)
    WHERE order_id <> 'nan' AND status NOT IN ('', 'nan')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY dw_created_date DESC, status DESC) = 1
),
