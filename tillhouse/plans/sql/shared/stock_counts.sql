-- A stored row has no load time, which sorts it behind every staged one.
stock_counts AS (
    SELECT * REPLACE (nullif(inventory_location_id, 'nan') AS inventory_location_id)
    FROM (SELECT * FROM stg_inventory_data UNION ALL BY NAME SELECT * FROM inventory_fact)
    WHERE inventory_id <> 'nan' AND product_id <> 'nan'
),
