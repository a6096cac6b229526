WITH
-- include staged_orders
-- include priced_orders
days AS (
    SELECT load_day, lag(load_day) OVER (ORDER BY load_day) AS day_before
    FROM (
        SELECT dw_created_date::DATE AS load_day FROM staged_orders WHERE order_id IS NOT NULL
        UNION SELECT DATE '-infinity'
    )
),
winners_so_far AS (
    SELECT load_day, order_id, order_at, round(try_cast(order_total_price AS DECIMAL(24, 6)), 2) AS amount
    FROM dated_orders JOIN days ON dw_created_date::DATE <= load_day
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY load_day, order_id
        ORDER BY dw_created_date DESC, order_customer_id DESC, order_total_price DESC, order_date DESC
    ) = 1
),
states AS (
    SELECT load_day, order_id, date_trunc('month', order_at)::DATE AS order_month, amount
    FROM winners_so_far LEFT JOIN order_fact USING (order_id)
    UNION ALL
    SELECT load_day, order_id, date_trunc('month', order_date)::DATE, amount
    FROM (FROM priced_orders, days) ANTI JOIN winners_so_far USING (load_day, order_id)
),
compared AS (
    SELECT load_day, order_month, amount, true AS is_now,
        order_id IS NOT NULL
            AND NOT EXISTS (FROM states b WHERE b.load_day = day_before AND b.order_id = states.order_id) AS is_new
    FROM states JOIN days USING (load_day) WHERE day_before IS NOT NULL
    UNION ALL
    SELECT days.load_day, order_month, -amount, false, false FROM states JOIN days ON states.load_day = day_before
)
SELECT load_day, order_month, count(*) FILTER (is_now) AS order_count,
    coalesce(sum(amount) FILTER (is_now), 0)::DOUBLE AS revenue,
    coalesce(sum(amount) FILTER (is_new), 0)::DOUBLE AS new_revenue,
    coalesce(sum(amount) FILTER (NOT is_new), 0)::DOUBLE AS corrected_revenue
FROM compared
GROUP BY load_day, order_month
