SELECT order_id, coalesce(value_id, md5('order_status:' || order_status) || '_' || order_status) AS order_status_id,
    order_status, dw_created_date AS loaded_at
FROM stg_order_data LEFT JOIN value_dims ON dim_name = 'order_status' AND dim_value = order_status
WHERE order_id <> 'nan' AND order_status <> 'nan'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY dw_created_date DESC, order_status DESC) = 1
