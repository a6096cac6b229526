SELECT customer_id,
    sum(try_cast(total_price AS DECIMAL(18, 6)))::DOUBLE / nullif(count(order_id), 0) AS average_order_value
FROM order_fact
GROUP BY ALL
ORDER BY 2 DESC
