SELECT Month, Channel, orders, TotalSales, orders / SUM(orders) OVER (PARTITION BY Month) AS share
FROM (SELECT CAST(DATE_TRUNC('month', OrderTime) AS TIMESTAMP) AS Month, Channel, COUNT(*) AS orders,
             CAST(SUM(TRY_CAST(SalesAmount AS DECIMAL(18,2))) AS DOUBLE) AS TotalSales
      FROM silver WHERE OrderTime IS NOT NULL GROUP BY 1, 2) g
