WITH
-- include priced_orders
buyers AS (
    SELECT customer_id, (DATE '2024-06-01' - max(order_date)::DATE)::INT AS recency_days, count(*) AS order_count,
        coalesce(sum(amount), 0)::DOUBLE AS revenue
    FROM priced_orders
    WHERE customer_id IS NOT NULL AND order_date < '2024-06-01'
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM buyers
