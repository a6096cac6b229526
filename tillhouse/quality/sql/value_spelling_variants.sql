WITH staged AS (
    SELECT dim_name, dim_value, count(*) AS uses
    FROM stg_order_data UNPIVOT (dim_value FOR dim_name IN (
        order_payment_method AS payment_method, order_shipping_method AS shipping_method,
        order_status, order_shipping_status AS shipping_status
    ))
    GROUP BY ALL
),
seen AS (
    SELECT dim_name, dim_value, value_id IS NOT NULL AS is_stored, coalesce(uses, 0) AS staged_rows,
        regexp_replace(trim(lower(dim_value), ' '), ' +', ' ', 'g') AS meaning
    FROM staged FULL JOIN value_dims USING (dim_name, dim_value)
)
SELECT * EXCLUDE (meaning),
    first_value(dim_value) OVER (alike ORDER BY is_stored DESC, staged_rows DESC, dim_value DESC) AS suggested_value,
    count(*) OVER alike AS spellings
FROM seen
WHERE meaning NOT IN ('', 'nan')
WINDOW alike AS (PARTITION BY dim_name, meaning)
QUALIFY spellings > 1
