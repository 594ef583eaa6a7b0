SELECT StoreID, CAST(DATE_TRUNC('month', OrderTime) AS TIMESTAMP) AS Month, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE AnomalyFlag = 1) AS flagged,
       CAST(SUM(IsTempAnomaly) AS BIGINT) AS temp_flagged,
       CASE WHEN COUNT(AnomalyFlag) > 0
            THEN CAST(COUNT(*) FILTER (WHERE AnomalyFlag = 1) AS DOUBLE) / COUNT(AnomalyFlag) END AS anomaly_rate
FROM silver WHERE StoreID IS NOT NULL AND OrderTime IS NOT NULL GROUP BY 1, 2
