staged_orders AS (
    SELECT nullif(COLUMNS(* EXCLUDE (order_total_price, dw_created_date)), 'nan'),
        CASE WHEN isfinite(order_total_price) THEN order_total_price END AS order_total_price,
        dw_created_date
    FROM stg_order_data
),
dated_orders AS (
    SELECT *, try_strptime(
        regexp_extract(
            regexp_replace(COLUMNS('^(?:order_)?(order|delivery|payment|shipping)_date$'), '/0000', ''),
            '^ *([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}) *$', 1
        ),
        '%m/%d/%Y'
    ) AS "\1_at"
    FROM staged_orders
),
order_winners AS (
    SELECT * FROM dated_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY dw_created_date DESC, order_customer_id DESC, order_total_price DESC, order_date DESC,
            order_delivery_date DESC, order_payment_method DESC, order_payment_date DESC, order_shipping_method DESC,
            order_shipping_status DESC, order_shipping_date DESC, order_status DESC
    ) = 1
),
