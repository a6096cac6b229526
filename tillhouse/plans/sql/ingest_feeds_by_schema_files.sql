WITH
-- include raw_records
records AS (
    SELECT *, is_open OR has_bad_number OR field_count > len(names) + has_channel AS is_rejected
    FROM raw_records
    JOIN (SELECT file_id, if(fields[field_count] = 'channel', 1, 0) AS has_channel FROM raw_records WHERE is_header)
        USING (file_id)
    WHERE NOT is_header
),
declared AS (
    SELECT feed, column_name, column_no,
        CASE column_no WHEN price_at THEN 'double' WHEN quantity_at THEN 'bigint' ELSE 'string' END AS data_type
    FROM (
        SELECT *, unnest(names || ['channel']) AS column_name, unnest(range(1, len(names) + 2))::INTEGER AS column_no
        FROM feeds
    )
),
cells AS (
    SELECT declared.*, is_rejected,
        CASE
            WHEN is_rejected THEN NULL
            WHEN data_type = 'double' THEN if(price = 0, 0, price)::VARCHAR
            WHEN data_type = 'bigint' THEN quantity::VARCHAR
            ELSE fields[column_no]
        END AS value
    FROM declared LEFT JOIN records USING (feed)
)
SELECT feed, column_name, column_no, data_type, count(*) FILTER (NOT is_rejected) AS row_count,
    count(*) FILTER (is_rejected) AS rejected_records, count(value) AS filled_count,
    count(DISTINCT value) AS distinct_count,
    'processed_' || CASE feed WHEN 'customer' THEN 'Customer' WHEN 'inventory' THEN 'Inventory' ELSE feed END || '.csv'
        AS cleaned_path
FROM cells
GROUP BY feed, column_name, column_no, data_type
