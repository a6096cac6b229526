-- Only the customer dimension shows that the loads came in two batches. Elsewhere the latest row wins either way.
WITH
-- include staged_customers
customer_loads AS (
    SELECT *, CASE WHEN dw_created_date < '2024-06-15' THEN '2024-06-14' ELSE '2024-06-15' END::TIMESTAMP AS load_day
    FROM accepted_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, load_day
        ORDER BY dw_created_date DESC, customer_name DESC, customer_email DESC, customer_phone DESC
    ) = 1
),
-- include customer_versions
-- include staged_orders
-- include staged_order_items
-- include staged_products
-- include staged_inventory
merged_orders AS (
    SELECT CASE WHEN w.order_id IS NULL THEN f.total_price ELSE w.order_total_price END AS total_price
    FROM order_fact f FULL JOIN order_winners w ON f.order_id = w.order_id
)
SELECT 'customer_dim' AS table_name, count(*) AS row_count,
    count(*) FILTER (current_flag AND end_date IS NULL)::DOUBLE AS total
FROM customer_versions
UNION ALL
SELECT 'product_dim', count(*), sum(try_cast(product_price AS DECIMAL(18, 6)))::DOUBLE FROM merged_products
UNION ALL
SELECT 'order_fact', count(*), sum(try_cast(total_price AS DECIMAL(18, 6)))::DOUBLE FROM merged_orders
UNION ALL
SELECT 'order_items_fact', count(*), sum(try_cast(order_item_price AS DECIMAL(18, 6)))::DOUBLE FROM merged_items
UNION ALL
SELECT 'inventory_fact', count(*), sum(inventory_quantity::DOUBLE) FROM merged_inventory
