WITH
-- include customer_states
changes AS (
    SELECT *, first_value(CASE WHEN end_date < start_date THEN start_date ELSE end_date END)
        OVER (PARTITION BY customer_id ORDER BY start_date DESC) AS last_end
    FROM customer_states
    QUALIFY lag([customer_name, customer_email, customer_phone]) OVER (PARTITION BY customer_id ORDER BY start_date)
        IS DISTINCT FROM [customer_name, customer_email, customer_phone]
)
SELECT *, end_date IS NULL AS current_flag
FROM (
    SELECT customer_id, customer_name, customer_email, customer_phone, start_date,
        coalesce(lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date), last_end) AS end_date
    FROM changes
)
