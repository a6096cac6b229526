WITH
-- include raw_records
SELECT feed, date_trunc('hour', uploaded_at) AS upload_hour, count(DISTINCT file_id) AS files,
    count(*) FILTER (NOT is_header AND NOT (is_malformed OR has_bad_number)) AS accepted_records,
    count(*) FILTER (NOT is_header AND (is_malformed OR has_bad_number)) AS rejected_records
FROM landing_files SEMI JOIN feeds USING (feed) LEFT JOIN raw_records USING (file_id, feed)
GROUP BY ALL
