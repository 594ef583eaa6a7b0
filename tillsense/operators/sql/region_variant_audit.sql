SELECT Region AS raw_region, NULLIF(UPPER(TRIM(Region, ' ')), '') AS canonical, COUNT(*) AS rows
FROM order_feed GROUP BY 1
