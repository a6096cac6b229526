inventory_winners AS (
    SELECT * FROM (
        SELECT * REPLACE (nullif(inventory_location_id, 'nan') AS inventory_location_id)
        FROM stg_inventory_data
        WHERE inventory_id <> 'nan' AND product_id <> 'nan'
    )
    QUALIFY row_number() OVER (
        PARTITION BY inventory_id, product_id
        ORDER BY dw_created_date DESC, inventory_quantity DESC, inventory_location_id DESC
    ) = 1
),
merged_inventory AS (
    SELECT inventory_winners.* FROM inventory_winners LEFT JOIN inventory_fact USING (inventory_id, product_id)
    UNION ALL BY NAME
    SELECT * FROM inventory_fact ANTI JOIN inventory_winners USING (inventory_id, product_id)
),
