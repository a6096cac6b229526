WITH value_dimensions(table_name, id_column, value_column) AS (
    VALUES ('payment_method_dim', 'payment_method_id', 'payment_method'),
        ('shipping_method_dim', 'shipping_method_id', 'shipping_method'),
        ('order_status_dim', 'order_status_id', 'status'),
        ('shipping_status_dim', 'shipping_status_id', 'status')
),
declared AS (
    SELECT table_name, [id_column, value_column, 'start_date', 'end_date', 'current_flag'] AS names,
        NULL::BIGINT AS stored_rows
    FROM value_dimensions
    UNION ALL
    SELECT 'customer_dim',
        ['customer_id', 'customer_name', 'customer_email', 'customer_phone', 'start_date', 'end_date', 'current_flag'],
        count(*)
    FROM customer_dim
    UNION ALL
    SELECT 'order_fact',
        ['order_fact_id', 'order_id', 'customer_id', 'total_price', 'order_date', 'delivery_date', 'payment_method_id',
         'payment_date', 'shipping_method_id', 'shipping_status_id', 'shipping_date', 'shipping_address',
         'billing_address', 'payment_status'],
        count(*)
    FROM order_fact
    UNION ALL
    SELECT 'order_items_fact', ['order_id', 'product_id', 'order_quantity', 'order_item_price'], NULL
    UNION ALL
    SELECT 'inventory_fact', ['inventory_id', 'product_id', 'inventory_quantity', 'inventory_location_id'], NULL
)
SELECT table_name, column_name, list_position(names, column_name) AS column_no,
    CASE string_split(column_name, '_')[-1]
        WHEN 'date' THEN 'timestamp_ntz' WHEN 'flag' THEN 'boolean' WHEN 'price' THEN 'double'
        WHEN 'quantity' THEN 'bigint' ELSE 'string'
    END AS data_type,
    stored_rows IS NULL AS created, coalesce(stored_rows, 0) AS row_count
FROM (SELECT *, unnest(names) AS column_name FROM declared)
