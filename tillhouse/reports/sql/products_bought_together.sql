WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM order_items_fact)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id,
    (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT AS rank_no,
    b.product_id AS other_product_id, count(*) AS order_count, count(*) / a.baskets AS confidence,
    count(*) / a.baskets * (SELECT count(DISTINCT order_id) FROM lines) / b.baskets AS lift
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 2
QUALIFY rank_no <= 5
