WITH
-- include raw_feeds
SELECT * FROM raw_order_items
