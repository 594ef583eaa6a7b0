SELECT StoreID, CAST(OrderTime AS DATE) AS Day,
       COUNT(t) AS readings, MIN(t) AS min_temp, MAX(t) AS max_temp, AVG(t) AS avg_temp,
       COUNT(*) FILTER (WHERE Temperature IS NULL OR isnan(Temperature)) AS invalid,
       CAST(SUM(IsTempAnomaly) AS BIGINT) AS out_of_range
FROM (SELECT *, CASE WHEN NOT isnan(Temperature) THEN Temperature END AS t FROM silver) s
WHERE StoreID IS NOT NULL AND OrderTime IS NOT NULL GROUP BY 1, 2
