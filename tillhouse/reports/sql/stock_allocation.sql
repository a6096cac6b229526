WITH pending AS (
    SELECT order_id, min(order_date) AS order_date
    FROM order_fact JOIN value_dims ON value_id = shipping_status_id
    WHERE dim_value = 'Pending'
    GROUP BY order_id
),
queue AS (
    SELECT order_id, product_id, sum(order_quantity)::BIGINT AS demand,
        sum(demand) OVER (PARTITION BY product_id ORDER BY order_date, order_id) AS so_far
    FROM order_items_fact JOIN pending USING (order_id)
    WHERE order_quantity > 0 AND product_id IS NOT NULL
    GROUP BY order_id, product_id, order_date
),
stock AS (
    SELECT product_id, sum(inventory_quantity) AS units FROM inventory_fact WHERE inventory_quantity > 0 GROUP BY ALL
)
SELECT order_id, product_id, demand,
    (least(so_far, coalesce(units, 0)) - least(so_far - demand, coalesce(units, 0)))::BIGINT AS allocated,
    demand - allocated AS shortfall
FROM queue LEFT JOIN stock USING (product_id)
