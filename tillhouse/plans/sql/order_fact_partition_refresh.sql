WITH
-- include staged_orders
moves AS (
    SELECT f.order_fact_id IS NOT NULL AS is_stored, w.order_id IS NOT NULL AS is_staged,
        f.order_date::DATE AS old_day, w.order_at::DATE AS new_day
    FROM order_fact f FULL JOIN order_winners w ON f.order_id = w.order_id
),
entries AS (
    SELECT old_day AS order_day, 'before' AS kind FROM moves WHERE is_stored
    UNION ALL SELECT new_day, 'inserted' FROM moves WHERE NOT is_stored
    UNION ALL SELECT old_day, 'stays' FROM moves WHERE is_stored AND is_staged AND old_day IS NOT DISTINCT FROM new_day
    UNION ALL SELECT new_day, 'in' FROM moves WHERE is_stored AND is_staged AND old_day IS DISTINCT FROM new_day
    UNION ALL SELECT old_day, 'out' FROM moves WHERE is_stored AND is_staged AND old_day IS DISTINCT FROM new_day
)
SELECT order_day,
    count(*) FILTER (kind = 'before') AS rows_before,
    count(*) FILTER (kind = 'inserted') AS rows_inserted,
    count(*) FILTER (kind = 'stays') AS rows_updated,
    count(*) FILTER (kind = 'in') AS rows_moved_in,
    count(*) FILTER (kind = 'out') AS rows_moved_out,
    rows_before + rows_inserted + rows_moved_in - rows_moved_out AS rows_after
FROM entries
GROUP BY order_day
HAVING bool_or(kind <> 'before')
