WITH
-- include staged_order_items
SELECT * EXCLUDE (dw_created_date) FROM merged_items
