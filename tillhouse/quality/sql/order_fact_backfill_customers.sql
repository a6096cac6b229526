WITH
latest AS (
    SELECT order_id, nullif(order_customer_id, 'nan') AS order_customer_id
    FROM (FROM stg_order_data UNION ALL BY NAME FROM order_archive) mentions
    WHERE order_id <> 'nan'
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY dw_created_date DESC, nullif(mentions.order_customer_id, 'nan') DESC
    ) = 1
),
known AS (
    SELECT customer_id, nullif(regexp_extract(customer_id, '^0*([0-9]+)(\.0+)?$', 1), '') AS number
    FROM (SELECT customer_id FROM customer_dim UNION SELECT customer_id FROM stg_customer_data)
),
unambiguous AS (SELECT * FROM known QUALIFY count(*) OVER (PARTITION BY number) = 1),
meant AS (
    SELECT order_id, order_customer_id AS staged_customer_id, coalesce(k.customer_id, u.customer_id) AS customer_id
    FROM latest
    LEFT JOIN known k ON k.customer_id = order_customer_id
    LEFT JOIN unambiguous u ON u.number = regexp_extract(order_customer_id, '^0*([0-9]+)(\.0+)?$', 1)
)
SELECT meant.*, count(*) AS filled_rows
FROM meant JOIN order_fact USING (order_id)
WHERE order_fact.customer_id IS NULL
    AND meant.customer_id IN (SELECT customer_id FROM customer_dim WHERE current_flag AND end_date IS NULL)
GROUP BY ALL
