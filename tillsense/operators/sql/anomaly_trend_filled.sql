SELECT c.StoreID, c.Day,
       CASE WHEN t.Day IS NULL THEN 0 ELSE t.SystemAnomalies END AS SystemAnomalies,
       CASE WHEN t.Day IS NULL THEN 0 ELSE t.TempAnomalies END AS TempAnomalies,
       CASE WHEN t.Day IS NULL THEN 0.0 ELSE CAST(t.SalesExact AS DOUBLE) END AS Sales,
       t.Day IS NULL AS filled
FROM (SELECT StoreID, CAST(unnest(generate_series(MIN(Day), MAX(Day), INTERVAL 1 DAY)) AS DATE) AS Day
      FROM trend GROUP BY 1) c
LEFT JOIN trend t ON c.StoreID = t.StoreID AND c.Day = t.Day
