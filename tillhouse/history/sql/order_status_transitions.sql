WITH stays AS (
    SELECT order_id, dw_created_date AS since, max(order_status) AS status
    FROM stg_order_data
    WHERE order_id <> 'nan' AND order_status <> 'nan'
    GROUP BY order_id, dw_created_date
    QUALIFY lag(status) OVER (PARTITION BY order_id ORDER BY dw_created_date) IS DISTINCT FROM status
),
steps AS (
    SELECT order_id, status AS from_status, lead(status) OVER by_time AS to_status,
        epoch(lead(since) OVER by_time - since) AS duration
    FROM stays
    WINDOW by_time AS (PARTITION BY order_id ORDER BY since)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
    avg(duration) / 3600 AS mean_hours
FROM steps
WHERE to_status IS NOT NULL
GROUP BY ALL
