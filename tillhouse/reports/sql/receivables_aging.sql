WITH
-- include priced_orders
archived AS (
    SELECT order_id, lower(trim(order_status, ' ')) AS status FROM order_archive
    WHERE status NOT IN ('', 'nan')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY dw_created_date DESC, status DESC) = 1
),
single AS (
    SELECT order_id, max(customer_id) AS customer_id, max(amount) AS amount, min(payment_date)::DATE AS paid_on,
        DATE '2024-05-31' - min(order_date)::DATE AS age
    FROM priced_orders WHERE order_id <> 'nan' GROUP BY order_id
)
SELECT customer_id, count(*) AS open_orders, max(age)::INTEGER AS oldest_days, sum(amount)::DOUBLE AS open_amount,
    coalesce(sum(amount) FILTER (age <= 30), 0)::DOUBLE AS amount_0_30,
    coalesce(sum(amount) FILTER (age BETWEEN 31 AND 60), 0)::DOUBLE AS amount_31_60,
    coalesce(sum(amount) FILTER (age BETWEEN 61 AND 90), 0)::DOUBLE AS amount_61_90,
    coalesce(sum(amount) FILTER (age > 90), 0)::DOUBLE AS amount_over_90
FROM single LEFT JOIN archived USING (order_id)
WHERE age >= 0 AND amount > 0 AND coalesce(paid_on > DATE '2024-05-31', true)
    AND coalesce(status, '') NOT IN ('cancelled', 'returned', 'refunded')
GROUP BY customer_id
