-- include raw_records
readable AS (
    SELECT *, TIMESTAMP '2024-07-01 06:00:00' AS dw_created_date
    FROM raw_records
    WHERE NOT (is_header OR is_malformed OR has_bad_number)
),
raw_customers AS (
    SELECT fields[1] AS customer_id, fields[2] AS customer_name, fields[3] AS customer_email,
        fields[4] AS customer_phone, dw_created_date
    FROM readable WHERE feed = 'customer'
),
raw_orders AS (
    SELECT fields[1] AS order_id, fields[2] AS order_customer_id, price AS order_total_price, fields[4] AS order_date,
        fields[5] AS order_delivery_date, fields[6] AS order_payment_method, fields[7] AS order_payment_date,
        fields[8] AS order_shipping_method, fields[9] AS order_shipping_status, fields[10] AS order_shipping_date,
        fields[11] AS order_status, dw_created_date
    FROM readable WHERE feed = 'order'
),
raw_order_items AS (
    SELECT fields[1] AS order_id, fields[2] AS product_id, quantity AS order_quantity, price AS order_item_price,
        dw_created_date
    FROM readable WHERE feed = 'order_item'
),
raw_products AS (
    SELECT fields[1] AS product_id, fields[2] AS product_name, fields[3] AS product_category, price AS product_price,
        fields[5] AS product_description, dw_created_date
    FROM readable WHERE feed = 'product'
),
raw_inventory AS (
    SELECT fields[1] AS inventory_id, fields[2] AS product_id, quantity AS inventory_quantity,
        fields[4] AS inventory_location_id, dw_created_date
    FROM readable WHERE feed = 'inventory'
),
