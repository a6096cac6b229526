WITH names AS (
    SELECT DISTINCT customer_id, regexp_replace(trim(lower(customer_name), ' '), ' +', ' ', 'g') AS name
    FROM customer_dim
    WHERE current_flag AND end_date IS NULL AND name NOT IN ('', 'nan')
),
-- Two names are at most one typo apart if they agree before and after a gap of no or one character.
gaps AS (
    SELECT customer_id, name, left(name, kept) AS head, substr(name, kept + unnest([1, 2])) AS tail
    FROM (SELECT *, unnest(generate_series(0, length(name))) AS kept FROM names)
)
SELECT a.customer_id, b.customer_id AS other_customer_id, min((a.name <> b.name)::INT) AS distance
FROM gaps a JOIN gaps b USING (head, tail)
WHERE a.customer_id < b.customer_id
GROUP BY ALL
