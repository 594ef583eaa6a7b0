SELECT StoreID, CAST(OrderTime AS DATE) AS Day,
       CAST(SUM(AnomalyFlag) AS BIGINT) AS SystemAnomalies,
       CAST(SUM(IsTempAnomaly) AS BIGINT) AS TempAnomalies,
       CAST(SUM(TRY_CAST(SalesAmount AS DECIMAL(18,2))) AS DOUBLE) AS Sales
FROM silver GROUP BY 1, 2
