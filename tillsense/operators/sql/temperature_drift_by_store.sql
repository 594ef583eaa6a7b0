SELECT StoreID, CAST(COUNT(*) AS INTEGER) AS days, regr_slope(y, x) AS slope_per_day,
       regr_slope(y, x) > 0.005 AS drifting
FROM (SELECT StoreID, CAST(OrderTime AS DATE) - DATE '2023-01-01' AS x, AVG(Temperature) AS y
      FROM silver
      WHERE StoreID IS NOT NULL AND OrderTime IS NOT NULL AND NOT isnan(Temperature)
        AND Temperature BETWEEN -50 AND 60
      GROUP BY 1, 2) d
GROUP BY 1 HAVING COUNT(*) >= 30
