SELECT AnomalyFlag + IsTempAnomaly > 0 AS AnomalyDetected,
       CAST(SUM(TRY_CAST(SalesAmount AS DECIMAL(18,2))) AS DOUBLE) AS TotalSales,
       COUNT(DISTINCT OrderID) AS Orders
FROM silver GROUP BY 1
