SELECT order_id, dw_created_date, column_name, raw_text,
    column_name IN ('order_payment_date', 'order_shipping_date') AS blocks_load
FROM stg_order_data
UNPIVOT (raw_text FOR column_name IN (order_date, order_delivery_date, order_payment_date, order_shipping_date))
WHERE raw_text <> 'nan' AND NOT (
    regexp_full_match(raw_text, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *')
    AND coalesce(year(try_strptime(trim(raw_text, ' '), '%m/%d/%Y')) > 0, false)
)
