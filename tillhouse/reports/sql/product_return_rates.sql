WITH
-- include order_statuses
SELECT product_id, sum(order_quantity)::BIGINT AS ordered_units,
    coalesce(sum(order_quantity) FILTER (status = 'cancelled'), 0)::BIGINT AS cancelled_units,
    coalesce(sum(order_quantity) FILTER (status IN ('returned', 'refunded')), 0)::BIGINT AS returned_units,
    count(DISTINCT order_id) FILTER (status IN ('returned', 'refunded')) AS returned_orders,
    cancelled_units / ordered_units AS cancel_rate,
    returned_units / nullif(ordered_units - cancelled_units, 0) AS return_rate
FROM order_items_fact JOIN order_statuses USING (order_id)
WHERE product_id IS NOT NULL AND order_quantity > 0
GROUP BY product_id
