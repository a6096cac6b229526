WITH texts AS (
    SELECT 'stg_customer_data' AS table_name, dw_created_date, column_name, value
    FROM stg_customer_data
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (dw_created_date)))
    UNION ALL
    SELECT 'stg_order_data', dw_created_date::TIMESTAMP, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_order_data)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (dw_created_date)))
    UNION ALL
    SELECT 'stg_order_item_data', dw_created_date::TIMESTAMP, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_order_item_data)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (dw_created_date)))
    UNION ALL
    SELECT 'stg_product_data', dw_created_date::TIMESTAMP, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_product_data)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (dw_created_date)))
    UNION ALL
    SELECT 'stg_inventory_data', dw_created_date::TIMESTAMP, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_inventory_data)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (dw_created_date)))
),
cells AS (
    SELECT * REPLACE (
        CASE WHEN suffix(column_name, '_price') AND value IN ('-0.0', '-nan') THEN value[2:] ELSE value END AS value
    )
    FROM texts
)
SELECT table_name, dw_created_date::DATE AS load_day, column_name, count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (value = 'nan') AS nan_count,
    count(DISTINCT nullif(value, 'nan')) AS distinct_count,
    max(length(nullif(value, 'nan'))) FILTER (NOT regexp_matches(column_name, '_(price|quantity)$'))::INT AS max_length
FROM cells
GROUP BY ALL
