SELECT t.Tier, s.AnomalyFlag + s.IsTempAnomaly > 0 AS AnomalyDetected,
       CAST(SUM(TRY_CAST(s.SalesAmount AS DECIMAL(18,2))) AS DOUBLE) AS TotalSales,
       COUNT(DISTINCT s.OrderID) AS Orders
FROM silver s
JOIN (SELECT StoreID,
             CASE WHEN SUM(TRY_CAST(SalesAmount AS DECIMAL(18,2))) > 50000 THEN 'High'
                  WHEN SUM(TRY_CAST(SalesAmount AS DECIMAL(18,2))) > 20000 THEN 'Medium' ELSE 'Low' END AS Tier
      FROM silver GROUP BY 1) t ON s.StoreID IS NOT DISTINCT FROM t.StoreID
GROUP BY 1, 2
