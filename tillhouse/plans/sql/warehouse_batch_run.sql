WITH
-- include raw_feeds
customer_loads AS (
    SELECT *, TIMESTAMP '2024-07-01' AS load_day FROM raw_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY customer_name DESC, customer_email DESC, customer_phone DESC
    ) = 1
),
-- include customer_versions
stg_order_data AS (FROM raw_orders),
stg_order_item_data AS (FROM raw_order_items),
stg_product_data AS (FROM raw_products),
stg_inventory_data AS (FROM raw_inventory),
-- include staged_orders
-- include staged_order_items
-- include staged_products
-- include staged_inventory
merged_orders AS (
    SELECT CASE WHEN w.order_id IS NULL THEN f.total_price ELSE w.order_total_price END AS total_price
    FROM order_fact f FULL JOIN order_winners w ON f.order_id = w.order_id
),
new_values AS (
    SELECT dim_name, dim_value
    FROM raw_orders UNPIVOT (dim_value FOR dim_name IN (
        order_payment_method AS payment_method, order_shipping_method AS shipping_method,
        order_status, order_shipping_status AS shipping_status
    ))
    WHERE order_id IS NOT NULL
    EXCEPT
    SELECT dim_name, dim_value FROM value_dims
)
SELECT 'customer_dim' AS table_name, (SELECT count(*) FROM customer_dim) AS rows_before, count(*) AS rows_after,
    count(*) FILTER (current_flag AND end_date IS NULL)::DOUBLE AS total
FROM customer_versions
UNION ALL
SELECT 'product_dim', (SELECT count(*) FROM product_dim), count(*),
    sum(try_cast(product_price AS DECIMAL(18, 6)))::DOUBLE
FROM merged_products
UNION ALL
SELECT 'order_fact', (SELECT count(*) FROM order_fact), count(*),
    sum(try_cast(total_price AS DECIMAL(18, 6)))::DOUBLE
FROM merged_orders
UNION ALL
SELECT 'order_items_fact', (SELECT count(*) FROM order_items_fact), count(*),
    sum(try_cast(order_item_price AS DECIMAL(18, 6)))::DOUBLE
FROM merged_items
UNION ALL
SELECT 'inventory_fact', (SELECT count(*) FROM inventory_fact), count(*), sum(inventory_quantity::DOUBLE)
FROM merged_inventory
UNION ALL
SELECT dim_name || '_dim', count(value_id), count(dim_value),
    count(dim_value) FILTER (value_id IS NULL OR (current_flag AND end_date IS NULL))
FROM unnest(['payment_method', 'shipping_method', 'order_status', 'shipping_status']) dimensions(dim_name)
LEFT JOIN (FROM value_dims UNION ALL BY NAME FROM new_values) USING (dim_name)
GROUP BY dim_name
