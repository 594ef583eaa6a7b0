SELECT StoreID, CAST(SUM(TRY_CAST(SalesAmount AS DECIMAL(18,2))) AS DOUBLE) AS TotalSales,
       CAST(SUM(AnomalyFlag) AS BIGINT) AS AnomalyCount
FROM silver GROUP BY 1 HAVING SUM(AnomalyFlag) > 0
