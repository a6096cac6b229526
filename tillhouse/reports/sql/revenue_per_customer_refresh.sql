WITH
-- include resolved_orders
entries AS (
    SELECT customer_id, total_price, false AS is_after, order_id IN (SELECT order_id FROM resolved_orders) AS is_touched
    FROM order_fact
    UNION ALL
    SELECT customer_id, total_price, true, false FROM order_fact ANTI JOIN resolved_orders USING (order_id)
    UNION ALL
    SELECT r.customer_id, r.total_price, true, true FROM resolved_orders r LEFT JOIN order_fact USING (order_id)
)
SELECT customer_id, count(*) FILTER (NOT is_after) AS orders_before, count(*) FILTER (is_after) AS orders_after,
    coalesce(sum(amount) FILTER (NOT is_after), 0)::DOUBLE AS revenue_before,
    coalesce(sum(amount) FILTER (is_after), 0)::DOUBLE AS revenue_after
FROM (SELECT *, round(try_cast(total_price AS DECIMAL(24, 6)), 2) AS amount FROM entries)
GROUP BY customer_id
HAVING bool_or(is_touched)
