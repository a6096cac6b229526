WITH
-- include customer_states
SELECT customer_id, start_date AS changed_at, attribute, lag(new_value) OVER by_start AS old_value, new_value
FROM customer_states UNPIVOT INCLUDE NULLS (new_value FOR attribute IN (customer_name, customer_email, customer_phone))
WINDOW by_start AS (PARTITION BY customer_id, attribute ORDER BY start_date)
QUALIFY row_number() OVER by_start > 1 AND old_value IS DISTINCT FROM new_value
