SELECT inventory_location_id,
    sum(inventory_quantity * try_cast(product_price AS DECIMAL(18, 6)))::DOUBLE AS total_inventory_value
FROM inventory_fact JOIN product_dim USING (product_id)
GROUP BY ALL
ORDER BY 2 DESC
