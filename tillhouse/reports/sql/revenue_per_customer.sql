SELECT customer_id, sum(try_cast(total_price AS DECIMAL(18, 6)))::DOUBLE AS total_revenue
FROM order_fact
GROUP BY ALL
ORDER BY 2 DESC
