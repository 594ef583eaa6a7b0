SELECT CAST(ROW_NUMBER() OVER (ORDER BY anomalies DESC, StoreID) AS INTEGER) AS rank, StoreID, anomalies, temp_anomalies
FROM (SELECT StoreID, CAST(SUM(COALESCE(AnomalyFlag, 0)) AS BIGINT) AS anomalies,
             CAST(SUM(IsTempAnomaly) AS BIGINT) AS temp_anomalies
      FROM silver WHERE StoreID IS NOT NULL GROUP BY 1) g
ORDER BY anomalies DESC, StoreID LIMIT 10
