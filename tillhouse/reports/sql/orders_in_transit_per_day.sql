WITH
-- include priced_orders
trips AS (
    SELECT shipping_date::DATE AS shipped_on, delivery_date::DATE AS delivered_on, amount
    FROM priced_orders
    WHERE shipped_on <= coalesce(delivered_on, shipped_on)
),
days AS (
    SELECT unnest(generate_series(min(shipped_on), max(greatest(shipped_on, delivered_on)), INTERVAL 1 DAY))::DATE
        AS report_day
    FROM trips
)
SELECT report_day,
    count(*) FILTER (shipped_on = report_day) AS shipped,
    count(*) FILTER (delivered_on = report_day) AS delivered,
    count(shipped_on) FILTER (delivered_on IS DISTINCT FROM report_day) AS in_transit,
    coalesce(sum(amount) FILTER (delivered_on IS DISTINCT FROM report_day), 0)::DOUBLE AS value_in_transit
FROM days LEFT JOIN trips ON report_day BETWEEN shipped_on AND coalesce(delivered_on, 'infinity')
GROUP BY report_day
