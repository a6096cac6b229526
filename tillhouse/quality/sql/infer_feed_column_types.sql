WITH
-- include raw_records
declared AS (SELECT feed, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM feeds),
classed AS (
    SELECT feed, column_name, fields[place] AS value,
        CASE
            WHEN fields IS NULL THEN NULL
            WHEN value IS NULL THEN 'missing'
            WHEN regexp_full_match(value, ' *[+-]?[0-9]+ *') THEN 'whole'
            WHEN regexp_full_match(value, ' *[+-]?[0-9]+\.[0-9]+ *') THEN 'decimal'
            ELSE 'text'
        END AS class
    FROM declared LEFT JOIN (FROM raw_records WHERE NOT (is_header OR is_malformed)) USING (feed)
)
SELECT feed, column_name,
    count(*) FILTER (class = 'missing') AS missing_values,
    count(*) FILTER (class = 'whole') AS whole_values,
    count(*) FILTER (class = 'decimal') AS decimal_values,
    count(*) FILTER (class = 'text') AS text_values,
    count(*) FILTER (class <> 'text' AND regexp_matches(value, '^ *[+-]?0[0-9]')) AS leading_zero_values,
    CASE
        WHEN text_values > 0 OR whole_values + decimal_values = 0 THEN 'string'
        WHEN decimal_values + missing_values > 0 THEN 'double'
        ELSE 'bigint'
    END AS guessed_type
FROM classed
GROUP BY feed, column_name
