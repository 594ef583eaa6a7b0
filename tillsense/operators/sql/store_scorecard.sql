SELECT StoreID, CAST(total AS DOUBLE) AS TotalSales,
       CASE WHEN total > 50000 THEN 'High' WHEN total > 20000 THEN 'Medium' ELSE 'Low' END AS Tier,
       orders, system_anomalies, temp_anomalies,
       CAST(system_anomalies AS DOUBLE) / orders AS anomaly_rate, first_order, last_order, regions
FROM (SELECT StoreID, SUM(TRY_CAST(SalesAmount AS DECIMAL(18,2))) AS total, COUNT(*) AS orders,
             CAST(SUM(COALESCE(AnomalyFlag, 0)) AS BIGINT) AS system_anomalies,
             CAST(SUM(IsTempAnomaly) AS BIGINT) AS temp_anomalies,
             MIN(OrderTime) AS first_order, MAX(OrderTime) AS last_order,
             COUNT(DISTINCT Region) AS regions
      FROM silver WHERE StoreID IS NOT NULL GROUP BY 1) s
