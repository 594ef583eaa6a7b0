SELECT CAST(SUM(total * n) AS DOUBLE) / CAST(SUM(n) AS DOUBLE) AS WeightedAvgSales
FROM (SELECT SUM(TRY_CAST(SalesAmount AS DECIMAL(18,2))) AS total, CAST(SUM(AnomalyFlag) AS BIGINT) AS n
      FROM silver GROUP BY StoreID HAVING SUM(AnomalyFlag) > 0) s
