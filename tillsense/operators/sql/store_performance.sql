SELECT StoreID, CAST(total AS DOUBLE) AS TotalSales,
       CASE WHEN total > 50000 THEN 'High' WHEN total > 20000 THEN 'Medium' ELSE 'Low' END AS Tier
FROM (SELECT StoreID, SUM(TRY_CAST(SalesAmount AS DECIMAL(18,2))) AS total FROM silver GROUP BY 1) s
