WITH known AS (
    SELECT customer_id, nullif(regexp_extract(customer_id, '^0*([0-9]+)(\.0+)?$', 1), '') AS number
    FROM (SELECT customer_id FROM customer_dim UNION SELECT customer_id FROM stg_customer_data)
    WHERE customer_id <> 'nan'
),
strays AS (
    SELECT order_customer_id, nullif(regexp_extract(order_customer_id, '^0*([0-9]+)(\.0+)?$', 1), '') AS number,
        count(*) AS staged_rows
    FROM stg_order_data
    WHERE order_customer_id <> 'nan' AND order_customer_id NOT IN (SELECT customer_id FROM known)
    GROUP BY order_customer_id
)
SELECT order_customer_id, CASE WHEN count(customer_id) = 1 THEN min(customer_id) END AS repaired_customer_id,
    count(customer_id) AS candidates, staged_rows
FROM strays LEFT JOIN known USING (number)
GROUP BY order_customer_id, staged_rows
