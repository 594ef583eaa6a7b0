-- Gold anomaly_trend rows with a known store and day; the input of the series reports.
SELECT StoreID, CAST(OrderTime AS DATE) AS Day,
       CAST(SUM(AnomalyFlag) AS BIGINT) AS SystemAnomalies,
       CAST(SUM(IsTempAnomaly) AS BIGINT) AS TempAnomalies,
       SUM(TRY_CAST(SalesAmount AS DECIMAL(18,2))) AS SalesExact
FROM silver WHERE StoreID IS NOT NULL AND OrderTime IS NOT NULL GROUP BY 1, 2
