SELECT dw_created_date::DATE AS load_day, coalesce(nullif(order_status, 'nan'), 'unknown') AS order_status,
    count(DISTINCT order_id) AS order_count
FROM stg_order_data
WHERE order_id <> 'nan'
GROUP BY ALL
