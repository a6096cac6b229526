WITH
-- include staged_inventory
SELECT * EXCLUDE (dw_created_date) FROM merged_inventory
