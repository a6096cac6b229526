WITH used AS (
    SELECT 'order_fact.customer_id' AS relation, customer_id AS id FROM order_fact
    UNION ALL SELECT 'order_fact.payment_method_id', payment_method_id FROM order_fact
    UNION ALL SELECT 'order_fact.shipping_method_id', shipping_method_id FROM order_fact
    UNION ALL SELECT 'order_fact.shipping_status_id', shipping_status_id FROM order_fact
    UNION ALL SELECT 'order_fact.order_id', order_id FROM order_fact
    UNION ALL SELECT 'order_items_fact.order_id', order_id FROM order_items_fact
    UNION ALL SELECT 'order_items_fact.product_id', product_id FROM order_items_fact
    UNION ALL SELECT 'inventory_fact.product_id', product_id FROM inventory_fact
),
known AS (
    SELECT 'order_fact.customer_id' AS relation, customer_id AS id FROM customer_dim
    UNION SELECT 'order_fact.' || dim_name || '_id', value_id FROM value_dims
    UNION SELECT 'order_fact.order_id', order_id FROM order_items_fact
    UNION SELECT 'order_items_fact.order_id', order_id FROM order_fact
    UNION SELECT 'order_items_fact.product_id', product_id FROM product_dim
    UNION SELECT 'inventory_fact.product_id', product_id FROM product_dim
)
SELECT relations.relation, count(used.relation) AS row_count, count(used.relation) - count(used.id) AS null_rows,
    count(used.id) FILTER (known.id IS NULL) AS orphan_rows,
    count(DISTINCT used.id) FILTER (known.id IS NULL) AS orphan_keys
FROM unnest([
    'order_fact.customer_id', 'order_fact.payment_method_id', 'order_fact.shipping_method_id',
    'order_fact.shipping_status_id', 'order_fact.order_id', 'order_items_fact.order_id', 'order_items_fact.product_id',
    'inventory_fact.product_id'
]) relations(relation)
LEFT JOIN used ON used.relation = relations.relation
LEFT JOIN known ON known.relation = used.relation AND known.id = used.id
GROUP BY relations.relation
