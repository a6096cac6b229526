WITH
-- include staged_inventory
stored AS (
    SELECT inventory_id, product_id, inventory_quantity, nullif(inventory_location_id, 'nan') AS place,
        true AS is_stored
    FROM inventory_fact
    WHERE inventory_id <> 'nan' AND product_id <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY inventory_id, product_id ORDER BY inventory_quantity DESC, place DESC) = 1
),
old_prices AS (
    SELECT product_id, max(product_price) AS price FROM product_dim WHERE isfinite(product_price) GROUP BY ALL
),
new_prices AS (
    SELECT product_id, product_price AS price FROM stg_product_data WHERE isfinite(product_price)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY dw_created_date DESC, product_price DESC) = 1
),
positions AS (
    SELECT if(is_stored, place, w.inventory_location_id) AS old_place,
        if(dw_created_date IS NULL, place, w.inventory_location_id) AS new_place,
        coalesce(stored.inventory_quantity, 0) AS old_quantity,
        coalesce(if(dw_created_date IS NULL, stored.inventory_quantity, w.inventory_quantity), 0) AS new_quantity,
        round(coalesce(o.price, 0)::DECIMAL(24, 6), 2) AS old_price,
        round(coalesce(n.price, o.price, 0)::DECIMAL(24, 6), 2) AS new_price,
        if(old_place IS DISTINCT FROM new_place, old_quantity * old_price, 0) AS moved
    FROM stored FULL JOIN inventory_winners w USING (inventory_id, product_id)
    LEFT JOIN old_prices o USING (product_id)
    LEFT JOIN new_prices n USING (product_id)
),
entries AS (
    SELECT old_place AS inventory_location_id, old_quantity * old_price AS opening_value, moved AS moved_out
    FROM positions
    UNION ALL BY NAME
    SELECT new_place AS inventory_location_id, moved AS moved_in,
        (new_quantity - old_quantity) * old_price AS quantity_effect,
        new_quantity * (new_price - old_price) AS price_effect, new_quantity * new_price AS closing_value
    FROM positions
)
SELECT inventory_location_id, coalesce(sum(COLUMNS(* EXCLUDE inventory_location_id)), 0)::DOUBLE
FROM entries
GROUP BY inventory_location_id
