feeds(feed, names, price_at, quantity_at) AS (
    VALUES
        ('customer', ['customer_id', 'customer_name', 'customer_email', 'customer_phone'], NULL, NULL),
        ('order', ['order_id', 'order_customer_id', 'order_total_price', 'order_date', 'order_delivery_date',
                   'order_payment_method', 'order_payment_date', 'order_shipping_method', 'order_shipping_status',
                   'order_shipping_date', 'order_status'], 3, NULL),
        ('order_item', ['order_id', 'product_id', 'order_quantity', 'order_item_price'], 4, 3),
        ('product', ['product_id', 'product_name', 'product_category', 'product_price', 'product_description'],
         4, NULL),
        ('inventory', ['inventory_id', 'product_id', 'inventory_quantity', 'inventory_location_id'], NULL, 3)
),
-- A token is a field with the comma or line end after it, or a quote that never closes with the rest of the file.
raw_tokens AS (
    SELECT file_id, feed, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
    FROM (
        SELECT file_id, feed, regexp_extract_all(
            regexp_replace(content, '^\x{FEFF}', ''),
            '(?s)"(?:[^"\\]|\\.|"")*\\?$'
            || '|(?:"(?:[^"\\]|\\.|"")*")?(?:(?:[^",\n\\]|\\.)(?:[^,\n\\]|\\.)*?)??(?:,|\r?\n|\\?$)'
        ) AS tokens
        FROM landing_files
    )
),
raw_fields AS (
    SELECT *,
        regexp_full_match(token, '(?s)"(?:[^"\\]|\\.|"")*\\?') AS is_open,
        regexp_extract(
            token, '(?s)^(?:"((?:[^"\\]|\\.|"")*)")?((?:[^\\]|\\.|\\$)*?)(,|\r?\n|)$', ['inside', 'outside', 'ending']
        ) AS part
    FROM raw_tokens
),
raw_lines AS (
    SELECT file_id, feed, line_no,
        regexp_replace(string_agg(token, '' ORDER BY token_no), '\r?\n$', '') AS line,
        bool_or(is_open) AS is_open,
        count(*) FILTER (part.ending = ',') + 1 AS field_count,
        list(
            CASE WHEN value NOT IN (
                '', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan',
                '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
            ) THEN value END
            ORDER BY token_no
        ) AS fields
    FROM (
        SELECT *,
            replace(
                regexp_replace(coalesce(part.inside, ''), '(?s)\\(.)|"(")', '\1\2', 'g')
                || regexp_replace(coalesce(part.outside, ''), '(?s)\\(.)', '\1', 'g'),
                chr(10), ' '
            ) AS value,
            count(*) FILTER (part.ending <> ',') OVER (
                PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS line_no
        FROM raw_fields
    )
    GROUP BY file_id, feed, line_no
),
raw_records AS (
    SELECT *,
        (fields[price_at] IS NOT NULL AND price IS NULL)
        OR (fields[quantity_at] IS NOT NULL AND quantity IS NULL) AS has_bad_number
    FROM (
        SELECT file_id, feed, names, line, fields, price_at, quantity_at, is_open, field_count,
            line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
            is_open OR field_count > len(names) AS is_malformed,
            field_count < len(names) AS is_short,
            try_cast(regexp_extract(fields[price_at], '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS price,
            try_cast(regexp_extract(fields[quantity_at], '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS BIGINT) AS quantity
        FROM raw_lines JOIN feeds USING (feed)
        WHERE line <> ''
    )
),
