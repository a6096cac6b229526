WITH counts AS (
    SELECT inventory_id, product_id, dw_created_date, max(inventory_quantity) AS quantity
    FROM stg_inventory_data
    WHERE inventory_id <> 'nan' AND product_id <> 'nan' AND inventory_quantity IS NOT NULL
    GROUP BY ALL
),
followed AS (
    SELECT *, min(CASE WHEN quantity > 0 THEN dw_created_date END)
        OVER (PARTITION BY inventory_id, product_id ORDER BY dw_created_date DESC) AS back_at
    FROM counts
)
SELECT inventory_id, product_id, min(dw_created_date) AS out_at, back_at, count(*) AS empty_counts
FROM followed
WHERE quantity <= 0
GROUP BY ALL
