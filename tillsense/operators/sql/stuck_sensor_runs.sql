SELECT StoreID, MIN(OrderTime) AS run_start, MAX(OrderTime) AS run_end, COUNT(*) AS readings,
       MIN(t) AS Temperature
FROM (SELECT *, SUM(starts) OVER (PARTITION BY StoreID ORDER BY OrderTime, OrderID NULLS LAST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM (SELECT StoreID, OrderTime, OrderID, t,
                   CASE WHEN t IS NOT NULL AND LAG(t) OVER w IS NOT NULL AND t = LAG(t) OVER w THEN 0 ELSE 1 END AS starts
            FROM (SELECT *, CASE WHEN NOT isnan(Temperature) THEN Temperature END AS t FROM silver
                  WHERE StoreID IS NOT NULL AND OrderTime IS NOT NULL) v
            WINDOW w AS (PARTITION BY StoreID ORDER BY OrderTime, OrderID NULLS LAST)) s) r
WHERE t IS NOT NULL
GROUP BY StoreID, run HAVING COUNT(*) >= 5
