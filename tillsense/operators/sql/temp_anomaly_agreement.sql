SELECT StoreID,
       COUNT(*) FILTER (WHERE AnomalyFlag = 1 AND IsTempAnomaly = 1) AS both,
       COUNT(*) FILTER (WHERE AnomalyFlag = 1 AND IsTempAnomaly = 0) AS system_only,
       COUNT(*) FILTER (WHERE AnomalyFlag = 0 AND IsTempAnomaly = 1) AS temp_only,
       COUNT(*) FILTER (WHERE AnomalyFlag = 0 AND IsTempAnomaly = 0) AS neither,
       COUNT(*) FILTER (WHERE AnomalyFlag IS NULL OR AnomalyFlag NOT IN (0, 1)) AS unknown
FROM silver GROUP BY 1
