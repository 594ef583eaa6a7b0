SELECT StoreID, COUNT(*) AS regions, arg_min(region, (-n, region)) AS main_region,
       CAST(MAX(n) AS DOUBLE) / SUM(n) AS main_share
FROM (SELECT StoreID, UPPER(TRIM(Region)) AS region, COUNT(*) AS n FROM silver
      WHERE StoreID IS NOT NULL AND TRIM(Region) <> '' GROUP BY 1, 2) g
GROUP BY 1 HAVING COUNT(*) >= 2
