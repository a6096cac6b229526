WITH staged AS (
    SELECT 'customer' AS feed, customer_id AS first_key, '' AS second_key, dw_created_date FROM stg_customer_data
    UNION ALL SELECT 'order', order_id, '', dw_created_date FROM stg_order_data
    UNION ALL SELECT 'order_item', order_id, product_id, dw_created_date FROM stg_order_item_data
    UNION ALL SELECT 'product', product_id, '', dw_created_date FROM stg_product_data
    UNION ALL SELECT 'inventory', inventory_id, product_id, dw_created_date FROM stg_inventory_data
),
stored AS (
    SELECT 'customer' AS feed, customer_id AS first_key, '' AS second_key FROM customer_dim
    UNION SELECT 'order', order_id, '' FROM order_fact
    UNION SELECT 'order_item', order_id, product_id FROM order_items_fact
    UNION SELECT 'product', product_id, '' FROM product_dim
    UNION SELECT 'inventory', inventory_id, product_id FROM inventory_fact
),
daily AS (
    SELECT feed, first_key, second_key, dw_created_date::DATE AS load_day, count(*) AS n,
        coalesce(first_key <> 'nan' AND second_key <> 'nan', false) AS is_accepted
    FROM staged
    GROUP BY ALL
),
judged AS (
    SELECT daily.*,
        stored.feed IS NULL AND load_day = min(load_day) OVER (PARTITION BY feed, first_key, second_key) AS is_new
    FROM daily LEFT JOIN stored USING (feed, first_key, second_key)
)
SELECT load_day, feed,
    sum(n)::BIGINT AS staged_rows,
    coalesce(sum(n) FILTER (NOT is_accepted), 0)::BIGINT AS rejected_rows,
    coalesce(sum(n - 1) FILTER (is_accepted), 0)::BIGINT AS superseded_rows,
    count(*) FILTER (is_accepted AND is_new) AS new_keys,
    count(*) FILTER (is_accepted AND NOT is_new) AS known_keys
FROM judged
GROUP BY load_day, feed
