SELECT Region, CAST(OrderTime AS DATE) AS Day,
       CAST(SUM(TRY_CAST(SalesAmount AS DECIMAL(18,2))) AS DOUBLE) AS TotalSales,
       CAST(SUM(Quantity) AS BIGINT) AS UnitsSold
FROM silver GROUP BY 1, 2
