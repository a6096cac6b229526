WITH RECURSIVE lines AS (
    SELECT DISTINCT order_id, product_id FROM order_items_fact WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
occurrences AS (
    SELECT order_id, [product_id] AS products FROM lines
    UNION ALL
    SELECT order_id, list_append(products, product_id)
    FROM occurrences JOIN lines USING (order_id)
    WHERE len(products) < 5 AND product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= 10
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size, count(*) AS order_count
FROM occurrences
WHERE len(products) > 1
GROUP BY products
