SELECT COUNT(*) AS raw_rows FROM order_feed
