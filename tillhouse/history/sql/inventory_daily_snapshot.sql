WITH
-- include stock_counts
days AS (
    SELECT unnest(generate_series(min(dw_created_date)::DATE, max(dw_created_date)::DATE, INTERVAL 1 DAY))::DATE
        AS snapshot_day
    FROM stg_inventory_data
),
states AS (
    SELECT * FROM days JOIN stock_counts ON coalesce(dw_created_date::DATE, '-infinity') <= snapshot_day
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_day, inventory_id, product_id
        ORDER BY dw_created_date DESC, inventory_quantity DESC, inventory_location_id DESC
    ) = 1
)
SELECT snapshot_day, inventory_location_id, count(*) AS positions,
    coalesce(sum(inventory_quantity), 0)::BIGINT AS total_quantity,
    count(*) FILTER (inventory_quantity <= 0) AS empty_positions
FROM states
GROUP BY ALL
