WITH arrivals AS (
    SELECT customer_id, min(dw_created_date)::DATE AS customer_day FROM stg_customer_data GROUP BY customer_id
),
staged AS (
    SELECT order_customer_id AS customer_id, order_id, dw_created_date::DATE AS load_day
    FROM stg_order_data
    WHERE order_id <> 'nan' AND order_customer_id <> 'nan'
)
SELECT customer_id, min(load_day) AS first_order_day, customer_day, (customer_day - min(load_day))::INT AS wait_days,
    count(DISTINCT order_id) AS waiting_orders
FROM staged ANTI JOIN customer_dim USING (customer_id) LEFT JOIN arrivals USING (customer_id)
WHERE customer_day IS NULL OR load_day < customer_day
GROUP BY customer_id, customer_day
