WITH activity AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS order_month,
        date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM order_fact
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
cells AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(order_month) FROM activity))))::INT
            AS months_since
    FROM activity
    GROUP BY cohort_month
)
SELECT c.cohort_month, months_since, cohort_size, count(customer_id) AS active_customers,
    count(customer_id) / cohort_size AS retention
FROM cells c
LEFT JOIN activity a
    ON a.cohort_month = c.cohort_month AND date_diff('month', a.cohort_month, a.order_month) = months_since
GROUP BY c.cohort_month, months_since, cohort_size
