WITH new_orders AS (
    SELECT order_id, min(dw_created_date) AS first_loaded_at
    FROM stg_order_data ANTI JOIN order_fact USING (order_id)
    WHERE order_id <> 'nan'
    GROUP BY order_id
)
SELECT o.order_id, first_loaded_at, count(DISTINCT product_id) AS matched_products,
    min(dw_created_date) AS first_line_at
FROM new_orders o
LEFT JOIN stg_order_item_data l
    ON l.order_id = o.order_id AND l.product_id <> 'nan'
    AND l.dw_created_date BETWEEN first_loaded_at - INTERVAL 72 HOUR AND first_loaded_at + INTERVAL 72 HOUR
GROUP BY ALL
