WITH
-- include raw_feeds
stg_order_data AS (FROM raw_orders),
-- include staged_orders
names AS (SELECT customer_id, max(customer_name) AS customer_name FROM raw_customers GROUP BY customer_id),
lines AS (SELECT order_id, count(DISTINCT product_id) AS products FROM raw_order_items GROUP BY order_id)
SELECT customer_id, customer_name, count(*) AS order_count, coalesce(sum(products), 0)::BIGINT AS line_count,
    sum(try_cast(order_total_price AS DECIMAL(18, 6)))::DOUBLE AS total_revenue, min(order_at) AS first_order_date
FROM order_winners
LEFT JOIN names ON customer_id = order_customer_id
LEFT JOIN lines USING (order_id)
GROUP BY customer_id, customer_name
