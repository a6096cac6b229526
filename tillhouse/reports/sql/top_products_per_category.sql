WITH
-- include priced_lines
months AS (SELECT order_id, date_trunc('month', min(order_date))::DATE AS order_month FROM order_fact GROUP BY ALL),
categories AS (SELECT product_id, max(nullif(product_category, 'nan')) AS category FROM product_dim GROUP BY ALL),
sales AS (
    SELECT order_month, coalesce(category, 'unknown') AS product_category, product_id,
        sum(order_quantity)::BIGINT AS units, round(sum(amount), 2)::DOUBLE AS revenue
    FROM priced_lines JOIN months USING (order_id) LEFT JOIN categories USING (product_id)
    WHERE order_month IS NOT NULL
    GROUP BY ALL
)
SELECT order_month, product_category,
    (row_number() OVER (PARTITION BY order_month, product_category ORDER BY revenue DESC, product_id))::INT AS rank_no,
    product_id, units, revenue
FROM sales
QUALIFY rank_no <= 5
