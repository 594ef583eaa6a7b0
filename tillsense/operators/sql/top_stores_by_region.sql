SELECT region, CAST(rank AS INTEGER) AS rank, StoreID, sales
FROM (SELECT region, StoreID, sales,
             ROW_NUMBER() OVER (PARTITION BY region ORDER BY sales DESC NULLS LAST, StoreID) AS rank
      FROM (SELECT UPPER(TRIM(Region)) AS region, StoreID,
                   CAST(SUM(TRY_CAST(SalesAmount AS DECIMAL(18,2))) AS DOUBLE) AS sales
            FROM silver WHERE StoreID IS NOT NULL AND TRIM(Region) <> '' GROUP BY 1, 2) g) r
WHERE rank <= 5
