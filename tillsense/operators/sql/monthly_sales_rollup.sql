SELECT CASE GROUPING(Region) * 2 + GROUPING(Month) WHEN 0 THEN 'region_month' WHEN 1 THEN 'region'
            WHEN 2 THEN 'month' ELSE 'total' END AS level,
       Region, Month,
       CAST(SUM(TRY_CAST(SalesAmount AS DECIMAL(18,2))) AS DOUBLE) AS TotalSales,
       CAST(SUM(Quantity) AS BIGINT) AS UnitsSold
FROM (SELECT Region, CAST(DATE_TRUNC('month', OrderTime) AS TIMESTAMP) AS Month, SalesAmount, Quantity FROM silver) s
GROUP BY CUBE (Region, Month)
