priced_lines AS (
    SELECT *, order_quantity * try_cast(order_item_price::VARCHAR AS DECIMAL(30, 17)) AS amount
    FROM order_items_fact
    WHERE product_id IS NOT NULL AND amount IS NOT NULL
),
