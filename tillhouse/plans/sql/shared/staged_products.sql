product_winners AS (
    SELECT * FROM (
        SELECT product_id, nullif(product_name, 'nan') AS product_name,
            nullif(product_category, 'nan') AS product_category,
            CASE WHEN isfinite(product_price) THEN product_price END AS product_price,
            nullif(product_description, 'nan') AS product_description, dw_created_date
        FROM stg_product_data
        WHERE product_id <> 'nan'
    )
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY dw_created_date DESC, product_name DESC, product_category DESC, product_price DESC,
            product_description DESC
    ) = 1
),
merged_products AS (
    SELECT product_winners.* FROM product_winners LEFT JOIN product_dim USING (product_id)
    UNION ALL BY NAME
    SELECT * FROM product_dim ANTI JOIN product_winners USING (product_id)
),
