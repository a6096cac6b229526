SELECT (row_number() OVER (ORDER BY f.order_date, f.order_id, f.order_fact_id))::VARCHAR AS order_fact_id,
    f.order_fact_id AS old_order_fact_id, order_id, order_date
FROM order_fact f
