WITH stock AS (
    SELECT product_id, sum(inventory_quantity) FILTER (inventory_quantity > 0) AS units FROM inventory_fact GROUP BY ALL
),
recent AS (
    SELECT order_id FROM order_fact GROUP BY order_id HAVING min(order_date)::DATE BETWEEN '2024-05-04' AND '2024-05-31'
),
sold AS (
    SELECT product_id, sum(order_quantity) AS units
    FROM order_items_fact JOIN recent USING (order_id)
    WHERE order_quantity > 0
    GROUP BY ALL
)
SELECT product_id, coalesce(stock.units, 0)::BIGINT AS on_hand, coalesce(sold.units, 0)::BIGINT AS units_sold,
    on_hand * 28 / sold.units AS cover_days
FROM stock FULL JOIN sold USING (product_id)
WHERE product_id IS NOT NULL
