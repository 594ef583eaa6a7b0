SELECT Region, CAST(SUM(total * n) AS DOUBLE) / CAST(SUM(n) AS DOUBLE) AS WeightedAvgSales, COUNT(*) AS stores
FROM (SELECT Region, StoreID, SUM(TRY_CAST(SalesAmount AS DECIMAL(18,2))) AS total,
             CAST(SUM(AnomalyFlag) AS BIGINT) AS n
      FROM silver GROUP BY 1, 2 HAVING SUM(AnomalyFlag) > 0) s
GROUP BY 1
