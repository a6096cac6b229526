WITH trips AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, dim_value AS shipping_method,
        (delivery_date::DATE - order_date::DATE)::INT AS lead_time
    FROM order_fact LEFT JOIN value_dims ON value_id = shipping_method_id
    WHERE order_date IS NOT NULL
)
SELECT order_month, shipping_method,
    count(*) FILTER (lead_time >= 0) AS delivered,
    count(*) FILTER (lead_time IS NULL) AS undelivered,
    count(*) FILTER (lead_time < 0) AS implausible,
    avg(lead_time) FILTER (lead_time >= 0) AS mean_days,
    (list(lead_time ORDER BY lead_time) FILTER (lead_time >= 0))[(delivered + 1) // 2] AS median_days,
    (list(lead_time ORDER BY lead_time) FILTER (lead_time >= 0))[(9 * delivered + 9) // 10] AS p90_days
FROM trips
GROUP BY order_month, shipping_method
