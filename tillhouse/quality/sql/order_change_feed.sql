WITH
-- include staged_orders
compared AS (
    SELECT w.order_id, count(f.order_id) AS stored_rows, concat_ws(',',
        max('customer_id') FILTER (nullif(f.customer_id, 'nan') IS DISTINCT FROM w.order_customer_id),
        max('delivery_date') FILTER (f.delivery_date IS DISTINCT FROM w.delivery_at),
        max('order_date') FILTER (f.order_date IS DISTINCT FROM w.order_at),
        max('payment_date') FILTER (f.payment_date IS DISTINCT FROM w.payment_at),
        max('payment_method') FILTER (nullif(p.dim_value, 'nan') IS DISTINCT FROM w.order_payment_method),
        max('shipping_date') FILTER (f.shipping_date IS DISTINCT FROM w.shipping_at),
        max('shipping_method') FILTER (nullif(m.dim_value, 'nan') IS DISTINCT FROM w.order_shipping_method),
        max('shipping_status') FILTER (nullif(s.dim_value, 'nan') IS DISTINCT FROM w.order_shipping_status),
        max('total_price') FILTER (
            CASE WHEN isfinite(f.total_price) THEN f.total_price END IS DISTINCT FROM w.order_total_price
        )
    ) AS differing
    FROM order_winners w
    LEFT JOIN order_fact f ON f.order_id = w.order_id
    LEFT JOIN value_dims p ON p.value_id = f.payment_method_id
    LEFT JOIN value_dims m ON m.value_id = f.shipping_method_id
    LEFT JOIN value_dims s ON s.value_id = f.shipping_status_id
    GROUP BY w.order_id
)
SELECT order_id,
    CASE WHEN stored_rows = 0 THEN 'insert' WHEN differing = '' THEN 'unchanged' ELSE 'update' END AS change_type,
    CASE WHEN stored_rows = 0 THEN '' ELSE differing END AS changed_columns
FROM compared
