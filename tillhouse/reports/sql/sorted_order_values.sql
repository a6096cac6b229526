SELECT date_trunc('month', order_date)::DATE AS order_month, dim_value AS payment_method,
    list(total_price ORDER BY total_price) AS order_values
FROM order_fact LEFT JOIN value_dims ON value_id = payment_method_id
WHERE order_date IS NOT NULL AND isfinite(total_price)
GROUP BY ALL
