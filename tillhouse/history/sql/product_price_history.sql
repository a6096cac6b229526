WITH changes AS (
    SELECT product_id, dw_created_date AS valid_from, max(product_price) AS price
    FROM stg_product_data
    WHERE product_id <> 'nan' AND isfinite(product_price)
    GROUP BY product_id, dw_created_date
    QUALIFY lag(price) OVER (PARTITION BY product_id ORDER BY dw_created_date) IS DISTINCT FROM price
),
stored AS (
    SELECT product_id, max(product_price) AS stored_price FROM product_dim WHERE isfinite(product_price) GROUP BY ALL
)
SELECT product_id, valid_from, lead(valid_from) OVER by_time AS valid_to, price AS product_price,
    coalesce(lag(price) OVER by_time, stored_price) AS previous_price
FROM changes LEFT JOIN stored USING (product_id)
WINDOW by_time AS (PARTITION BY product_id ORDER BY valid_from)
