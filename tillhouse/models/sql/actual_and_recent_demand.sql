WITH days AS (SELECT order_id, min(order_date)::DATE AS ordered_on FROM order_fact GROUP BY ALL),
categories AS (SELECT product_id, max(nullif(product_category, 'nan')) AS category FROM product_dim GROUP BY ALL),
sales AS (
    SELECT category, ordered_on, sum(order_quantity) AS units
    FROM order_items_fact JOIN days USING (order_id) JOIN categories USING (product_id)
    WHERE order_quantity > 0 AND category IS NOT NULL
    GROUP BY ALL
),
ahead AS (
    SELECT category, DATE '2024-04-01' + unnest(range(28))::INT AS ordered_on,
        coalesce(sum(units) FILTER (sales.ordered_on >= '2024-03-04'), 0) / 28 AS recent_mean
    FROM sales
    WHERE sales.ordered_on < '2024-04-01'
    GROUP BY category
)
SELECT category AS product_category, ordered_on AS forecast_day, coalesce(units, 0)::BIGINT AS actual_units, recent_mean
FROM ahead LEFT JOIN sales USING (category, ordered_on)
