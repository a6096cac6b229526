WITH
-- include raw_feeds
SELECT * FROM raw_customers
