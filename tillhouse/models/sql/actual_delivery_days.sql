SELECT order_fact_id, order_id,
    CASE WHEN delivery_date::DATE >= order_date::DATE THEN delivery_date::DATE - order_date::DATE END AS actual_days
FROM order_fact
WHERE order_date >= '2024-04-01'
