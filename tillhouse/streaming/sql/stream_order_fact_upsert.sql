WITH
-- include resolved_orders
SELECT r.*, count(*) AS fact_rows FROM resolved_orders r LEFT JOIN order_fact USING (order_id) GROUP BY ALL
