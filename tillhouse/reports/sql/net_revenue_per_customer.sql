WITH
-- include order_statuses
-- include priced_orders
judged AS (
    SELECT *, coalesce(status, '') NOT IN ('cancelled', 'returned', 'refunded') AS kept
    FROM priced_orders LEFT JOIN order_statuses USING (order_id)
)
SELECT customer_id, count(*) FILTER (kept) AS kept_orders, coalesce(sum(amount), 0)::DOUBLE AS gross_revenue,
    coalesce(sum(amount) FILTER (status = 'cancelled'), 0)::DOUBLE AS cancelled_revenue,
    coalesce(sum(amount) FILTER (status IN ('returned', 'refunded')), 0)::DOUBLE AS returned_revenue,
    coalesce(sum(amount) FILTER (kept), 0)::DOUBLE AS net_revenue
FROM judged
GROUP BY customer_id
ORDER BY net_revenue DESC
