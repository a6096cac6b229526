WITH totals AS (
    SELECT order_id, round(max(try_cast(total_price AS DECIMAL(24, 6))), 2) AS order_total
    FROM order_fact
    GROUP BY order_id
),
lines AS (
    SELECT order_id, round(sum(amount), 2) AS line_total, count(*) AS line_count, count(amount) AS priced
    FROM (SELECT *, order_quantity * try_cast(order_item_price AS DECIMAL(18, 6)) AS amount FROM order_items_fact)
    GROUP BY order_id
)
SELECT order_id,
    CASE
        WHEN totals.order_id IS NULL THEN 'no_order'
        WHEN lines.order_id IS NULL THEN 'no_lines'
        WHEN order_total IS NULL OR priced < line_count THEN 'unpriced'
        WHEN order_total <> line_total THEN 'mismatch'
    END AS finding,
    order_total::DOUBLE AS order_total, line_total::DOUBLE AS line_total, coalesce(line_count, 0) AS line_count
FROM totals FULL JOIN lines USING (order_id)
WHERE order_id IS NOT NULL AND finding IS NOT NULL
