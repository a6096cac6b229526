WITH counts AS (
    SELECT customer_id, count(*) AS row_count,
        count(*) FILTER (current_flag AND end_date IS NULL) AS current_rows,
        count(*) - count(DISTINCT d) AS repeated_rows,
        count(*) FILTER (current_flag = (end_date IS NOT NULL)) AS flag_mismatches,
        count(*) FILTER (end_date < start_date) AS reversed_rows
    FROM customer_dim d
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
periods AS (
    SELECT customer_id, start_date, max(until) OVER (
        PARTITION BY customer_id ORDER BY start_date, until ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reached
    FROM (SELECT DISTINCT customer_id, start_date, coalesce(end_date, 'infinity') AS until FROM customer_dim)
    WHERE until > start_date
)
SELECT counts.*,
    count(*) FILTER (start_date < reached) AS overlap_count, count(*) FILTER (start_date > reached) AS gap_count
FROM counts LEFT JOIN periods USING (customer_id)
GROUP BY ALL
HAVING current_rows <> 1 OR repeated_rows + flag_mismatches + reversed_rows + overlap_count + gap_count > 0
