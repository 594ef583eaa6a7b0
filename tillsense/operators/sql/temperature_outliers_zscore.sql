SELECT v.OrderID, v.StoreID, v.OrderTime, v.Temperature, (v.Temperature - s.m) / s.sd AS z
FROM (SELECT * FROM silver WHERE StoreID IS NOT NULL AND NOT isnan(Temperature) AND Temperature BETWEEN -50 AND 60) v
JOIN (SELECT StoreID, AVG(Temperature) AS m, STDDEV_SAMP(Temperature) AS sd, COUNT(*) AS n
      FROM silver WHERE StoreID IS NOT NULL AND NOT isnan(Temperature) AND Temperature BETWEEN -50 AND 60
      GROUP BY 1) s ON v.StoreID = s.StoreID
WHERE s.n >= 2 AND s.sd > 0 AND ABS((v.Temperature - s.m) / s.sd) > 3
