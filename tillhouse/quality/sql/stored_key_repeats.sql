WITH keys AS (
    SELECT 'customer_dim' AS table_name, count(*) AS copies,
        count(DISTINCT (customer_name, customer_email, customer_phone)) AS variants
    FROM customer_dim WHERE customer_id IS NOT NULL AND current_flag AND end_date IS NULL GROUP BY customer_id
    UNION ALL
    SELECT 'order_fact', count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (order_fact_id) FROM order_fact) t WHERE order_id IS NOT NULL GROUP BY order_id
    UNION ALL
    SELECT 'order_items_fact', count(*), count(DISTINCT t)
    FROM order_items_fact t WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id, product_id
    UNION ALL
    SELECT 'product_dim', count(*), count(DISTINCT t)
    FROM product_dim t WHERE product_id IS NOT NULL GROUP BY product_id
    UNION ALL
    SELECT 'inventory_fact', count(*), count(DISTINCT t)
    FROM inventory_fact t WHERE inventory_id IS NOT NULL AND product_id IS NOT NULL GROUP BY inventory_id, product_id
)
SELECT table_name, count(*) FILTER (copies > 1) AS repeated_keys, coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows,
    count(*) FILTER (variants > 1) AS conflicting_keys
FROM unnest(['customer_dim', 'order_fact', 'order_items_fact', 'product_dim', 'inventory_fact']) stored(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
