WITH
-- include raw_records
uploads AS (
    SELECT file_id, feed, nullif(min(file_id) OVER (PARTITION BY feed, content), file_id) AS first_id
    FROM landing_files SEMI JOIN feeds USING (feed)
)
SELECT file_id, feed,
    count(*) FILTER (is_header AND line = array_to_string(names, ',')) > 0 AS header_ok,
    count(*) FILTER (NOT is_header) AS records,
    count(*) FILTER (NOT is_header AND is_malformed) AS malformed_records,
    count(*) FILTER (NOT is_header AND NOT is_malformed AND is_short) AS short_records,
    count(*) FILTER (NOT is_header AND NOT is_malformed AND has_bad_number) AS bad_number_records,
    min(first_id) FILTER (NOT is_header) AS duplicate_of
FROM uploads LEFT JOIN raw_records USING (file_id, feed)
GROUP BY file_id, feed
