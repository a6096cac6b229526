WITH
-- include staged_orders
SELECT order_customer_id AS customer_id, count(*) AS order_count,
    sum(round(order_total_price::DECIMAL(24, 6), 2))::DOUBLE AS total_revenue
FROM order_winners
GROUP BY ALL
