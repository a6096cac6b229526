SELECT median(delivery_date::DATE - order_date::DATE) AS median_days
FROM order_fact
WHERE delivery_date::DATE >= order_date::DATE AND delivery_date < '2024-04-01'
