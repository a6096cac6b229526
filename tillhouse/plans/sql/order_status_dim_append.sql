WITH stored AS (SELECT * FROM value_dims WHERE dim_name = 'order_status'),
unseen AS (
    SELECT order_status AS dim_value FROM stg_order_data WHERE order_status <> 'nan'
    EXCEPT
    SELECT dim_value FROM stored
)
SELECT value_id AS order_status_id, dim_value AS status, start_date, end_date, current_flag FROM stored
UNION ALL
SELECT md5('order_status:' || dim_value) || '_' || dim_value, dim_value, TIMESTAMP '2024-07-01', NULL, true
FROM unseen
