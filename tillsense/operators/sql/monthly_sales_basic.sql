SELECT Region, CAST(DATE_TRUNC('month', OrderTime) AS TIMESTAMP) AS Month,
       CAST(SUM(TRY_CAST(SalesAmount AS DECIMAL(18,2))) AS DOUBLE) AS TotalSales
FROM silver GROUP BY 1, 2
