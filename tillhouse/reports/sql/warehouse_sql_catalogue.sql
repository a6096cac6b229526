WITH staged AS (
    SELECT 'stg_customer_data' AS table_name, customer_id AS id, customer_id AS second_id FROM stg_customer_data
    UNION ALL SELECT 'stg_order_data', order_id, order_id FROM stg_order_data
    UNION ALL SELECT 'stg_order_item_data', order_id, product_id FROM stg_order_item_data
    UNION ALL SELECT 'stg_product_data', product_id, product_id FROM stg_product_data
    UNION ALL SELECT 'stg_inventory_data', inventory_id, product_id FROM stg_inventory_data
),
ids AS (
    SELECT table_name, id FROM staged
    UNION ALL SELECT table_name || '_rejected', id FROM staged WHERE (id <> 'nan' AND second_id <> 'nan') IS NOT TRUE
    UNION ALL SELECT dim_name || '_dim', value_id FROM value_dims
    UNION ALL SELECT 'customer_dim', customer_id FROM customer_dim
    UNION ALL SELECT 'product_dim', product_id FROM product_dim
    UNION ALL SELECT 'order_fact', order_fact_id FROM order_fact
    UNION ALL SELECT unnest(['order_items_fact', 'order_line_mart']), order_id FROM order_items_fact
    UNION ALL SELECT 'inventory_fact', inventory_id FROM inventory_fact
    UNION ALL SELECT 'order_archive', archive_id::VARCHAR FROM order_archive
),
names AS (
    SELECT 'stg_' || feed || unnest(['_data', '_data_rejected']) AS table_name
    FROM unnest(['customer', 'order', 'order_item', 'product', 'inventory']) AS feeds(feed)
    UNION ALL
    SELECT unnest(['customer', 'product', 'payment_method', 'shipping_method', 'order_status', 'shipping_status'])
        || '_dim'
    UNION ALL
    SELECT unnest(['order_fact', 'order_items_fact', 'inventory_fact', 'order_archive', 'order_line_mart'])
)
SELECT table_name, count(ids.table_name) AS row_count, count(DISTINCT id) AS id_count
FROM names LEFT JOIN ids USING (table_name)
GROUP BY table_name
