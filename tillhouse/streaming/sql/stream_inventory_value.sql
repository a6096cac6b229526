WITH
-- include stock_counts
states AS (
    SELECT * FROM stock_counts
    QUALIFY row_number() OVER (
        PARTITION BY inventory_id, product_id
        ORDER BY dw_created_date DESC, inventory_quantity DESC, inventory_location_id DESC
    ) = 1
),
prices AS (
    SELECT product_id, round(max(try_cast(product_price AS DECIMAL(18, 6))), 2) AS price FROM product_dim GROUP BY ALL
)
SELECT inventory_location_id, count(*) AS positions, sum(inventory_quantity * price)::DOUBLE AS total_inventory_value
FROM states LEFT JOIN prices USING (product_id)
GROUP BY ALL
