item_winners AS (
    SELECT * FROM (
        SELECT * REPLACE (CASE WHEN isfinite(order_item_price) THEN order_item_price END AS order_item_price)
        FROM stg_order_item_data
        WHERE order_id <> 'nan' AND product_id <> 'nan'
    )
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product_id ORDER BY dw_created_date DESC, order_quantity DESC, order_item_price DESC
    ) = 1
),
merged_items AS (
    SELECT item_winners.* FROM item_winners LEFT JOIN order_items_fact USING (order_id, product_id)
    UNION ALL BY NAME
    SELECT * FROM order_items_fact ANTI JOIN item_winners USING (order_id, product_id)
),
