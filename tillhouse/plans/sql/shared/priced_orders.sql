priced_orders AS (SELECT *, round(try_cast(total_price AS DECIMAL(24, 6)), 2) AS amount FROM order_fact),
