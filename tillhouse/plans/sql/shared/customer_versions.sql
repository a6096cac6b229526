-- The dimension after customer_loads, which has one row per customer and load_day.
compared_loads AS (
    SELECT *,
        lag(load_day) OVER by_day IS NULL AS is_first,
        lag([customer_name, customer_email, customer_phone]) OVER by_day
            IS DISTINCT FROM [customer_name, customer_email, customer_phone] AS is_change
    FROM customer_loads
    WINDOW by_day AS (PARTITION BY customer_id ORDER BY load_day)
),
all_versions AS (
    SELECT *, TIMESTAMP '-infinity' AS added_on FROM customer_dim
    UNION ALL
    SELECT customer_id, customer_name, customer_email, customer_phone, load_day, NULL, true, load_day
    FROM compared_loads l
    WHERE is_change AND NOT (is_first AND EXISTS (
        SELECT 1 FROM customer_dim d
        WHERE d.customer_id = l.customer_id AND d.current_flag AND d.end_date IS NULL
            AND nullif(d.customer_name, 'nan') IS NOT DISTINCT FROM l.customer_name
            AND nullif(d.customer_email, 'nan') IS NOT DISTINCT FROM l.customer_email
            AND nullif(d.customer_phone, 'nan') IS NOT DISTINCT FROM l.customer_phone
    ))
),
customer_versions AS (
    SELECT customer_id, customer_name, customer_email, customer_phone, start_date,
        coalesce(closed_on, end_date) AS end_date, current_flag AND closed_on IS NULL AS current_flag
    FROM (
        SELECT *, (
            SELECT min(load_day) FROM customer_loads l
            WHERE l.customer_id = v.customer_id AND l.load_day > v.added_on AND v.current_flag AND v.end_date IS NULL
                AND (
                    nullif(v.customer_name, 'nan') IS DISTINCT FROM l.customer_name
                    OR nullif(v.customer_email, 'nan') IS DISTINCT FROM l.customer_email
                    OR nullif(v.customer_phone, 'nan') IS DISTINCT FROM l.customer_phone
                )
        ) AS closed_on
        FROM all_versions v
    )
),
