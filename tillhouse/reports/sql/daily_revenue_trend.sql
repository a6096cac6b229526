WITH
-- include priced_orders
days AS (
    SELECT unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY))::DATE AS order_day
    FROM order_fact
),
daily AS (
    SELECT order_day, count(order_date) AS order_count, coalesce(sum(amount), 0) AS amount
    FROM days LEFT JOIN priced_orders ON order_date::DATE = order_day
    GROUP BY order_day
)
SELECT order_day, order_count, amount::DOUBLE AS revenue,
    (sum(amount) OVER (ORDER BY order_day ROWS 6 PRECEDING))::DOUBLE AS revenue_7d,
    (sum(amount) OVER (PARTITION BY date_trunc('month', order_day) ORDER BY order_day))::DOUBLE AS revenue_month_to_date
FROM daily
