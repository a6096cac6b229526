WITH
-- include staged_products
SELECT * EXCLUDE (dw_created_date) FROM merged_products
