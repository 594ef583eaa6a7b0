-- Monthly sales over the latest version of each order from files that came before each month end.
SELECT reported_at, Region, CAST(DATE_TRUNC('month', OrderTime) AS TIMESTAMP) AS Month,
       CAST(SUM(TRY_CAST(SalesAmount AS DECIMAL(18,2))) AS DOUBLE) AS TotalSales,
       CAST(SUM(Quantity) AS BIGINT) AS UnitsSold
FROM (
  SELECT e.reported_at, d.*, ROW_NUMBER() OVER (PARTITION BY e.reported_at, OrderID
           ORDER BY modification_time DESC NULLS LAST, source_file DESC) AS latest
  FROM delivered d JOIN (
    SELECT DISTINCT CAST(DATE_TRUNC('month', CAST(l.modification_time AS TIMESTAMP)) + INTERVAL 1 MONTH AS TIMESTAMP) AS reported_at
    FROM landing_files l WHERE l.path IN (SELECT source_file FROM order_feed)) e
  ON d.modification_time IS NULL OR d.modification_time < e.reported_at) r
WHERE latest = 1
GROUP BY 1, 2, 3
