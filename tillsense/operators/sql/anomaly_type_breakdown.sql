SELECT Region, AnomalyType, COUNT(DISTINCT OrderID) AS orders,
       COUNT(*) FILTER (WHERE AnomalyFlag = 1) AS flagged_orders,
       CAST(SUM(TRY_CAST(SalesAmount AS DECIMAL(18,2))) AS DOUBLE) AS TotalSales
FROM silver GROUP BY 1, 2
