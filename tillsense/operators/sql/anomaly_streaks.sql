SELECT StoreID, MIN(Day) AS streak_start, MAX(Day) AS streak_end, CAST(COUNT(*) AS INTEGER) AS days,
       CAST(SUM(SystemAnomalies) AS BIGINT) AS anomalies
FROM (SELECT *, Day - CAST(ROW_NUMBER() OVER (PARTITION BY StoreID ORDER BY Day) AS INTEGER) AS island
      FROM trend WHERE SystemAnomalies > 0) t
GROUP BY StoreID, island HAVING COUNT(*) >= 3
