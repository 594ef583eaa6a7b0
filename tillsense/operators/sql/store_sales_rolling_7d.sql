SELECT a.StoreID, a.Day, CAST(SUM(b.SalesExact) AS DOUBLE) AS sales_7d,
       CAST(SUM(b.SystemAnomalies) AS BIGINT) AS anomalies_7d, CAST(COUNT(*) AS INTEGER) AS days_7d
FROM trend a JOIN trend b ON a.StoreID = b.StoreID AND b.Day BETWEEN a.Day - 6 AND a.Day
GROUP BY 1, 2
