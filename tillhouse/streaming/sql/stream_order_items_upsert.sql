WITH
-- include staged_order_items
SELECT * RENAME (dw_created_date AS loaded_at) FROM merged_items
