WITH staged AS (
    SELECT 'customer' AS feed, dw_created_date, customer_id AS first_key, '' AS second_key,
        [customer_name, customer_email, customer_phone] AS texts, NULL::DOUBLE AS price, NULL::BIGINT AS quantity
    FROM stg_customer_data
    UNION ALL
    SELECT 'order', dw_created_date, order_id, '',
        [order_customer_id, order_date, order_delivery_date, order_payment_method, order_payment_date,
         order_shipping_method, order_shipping_status, order_shipping_date, order_status],
        order_total_price, NULL
    FROM stg_order_data
    UNION ALL
    SELECT 'order_item', dw_created_date, order_id, product_id, [], order_item_price, order_quantity
    FROM stg_order_item_data
    UNION ALL
    SELECT 'product', dw_created_date, product_id, '', [product_name, product_category, product_description],
        product_price, NULL
    FROM stg_product_data
    UNION ALL
    SELECT 'inventory', dw_created_date, inventory_id, product_id, [inventory_location_id], NULL, inventory_quantity
    FROM stg_inventory_data
)
SELECT feed, dw_created_date, first_key, second_key, count(*) AS row_count,
    count(DISTINCT ([nullif(t, 'nan') FOR t IN texts], CASE WHEN isfinite(price) THEN price END, quantity))
        AS variant_count
FROM staged
WHERE first_key <> 'nan' AND second_key <> 'nan'
GROUP BY ALL
HAVING variant_count > 1
