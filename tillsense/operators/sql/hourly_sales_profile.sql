SELECT Region, CAST(hour(OrderTime) AS INTEGER) AS hour, COUNT(*) AS orders,
       CAST(SUM(TRY_CAST(SalesAmount AS DECIMAL(18,2))) AS DOUBLE) AS TotalSales
FROM silver WHERE OrderTime IS NOT NULL GROUP BY 1, 2
