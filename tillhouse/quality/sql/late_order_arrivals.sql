WITH
-- include staged_orders
first_days AS (
    SELECT order_id, dw_created_date::DATE AS load_day, load_day - min(order_at)::DATE AS delay
    FROM dated_orders ANTI JOIN order_fact USING (order_id)
    WHERE order_id IS NOT NULL
    GROUP BY order_id, load_day
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_day) = 1
)
SELECT load_day, count(*) AS new_orders, count(*) - count(delay) AS undated_orders,
    count(*) FILTER (delay > 7) AS late_orders, avg(delay) AS mean_delay_days, max(delay)::INT AS max_delay_days
FROM first_days
GROUP BY load_day
