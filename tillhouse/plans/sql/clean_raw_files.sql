WITH
-- include raw_records
cleaned AS (
    SELECT feed, list_append(list_resize(fields, len(names)), '2024-07-01 06:00:00') AS fields
    FROM raw_records
    WHERE NOT (is_header OR is_malformed)
)
SELECT feed, array_to_string(['"' || replace(coalesce(f, ''), '"', '""') || '"' FOR f IN fields], '|') AS line
FROM cleaned
