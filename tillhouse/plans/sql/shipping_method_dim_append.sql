WITH stored AS (SELECT * FROM value_dims WHERE dim_name = 'shipping_method'),
unseen AS (
    SELECT order_shipping_method AS dim_value FROM stg_order_data WHERE order_shipping_method <> 'nan'
    EXCEPT
    SELECT dim_value FROM stored
)
SELECT value_id AS shipping_method_id, dim_value AS shipping_method, start_date, end_date, current_flag FROM stored
UNION ALL
SELECT md5('shipping_method:' || dim_value) || '_' || dim_value, dim_value, TIMESTAMP '2024-07-01', NULL, true
FROM unseen
