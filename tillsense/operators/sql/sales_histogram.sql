SELECT bucket, lower, COUNT(*) AS orders,
       CAST(SUM(TRY_CAST(SalesAmount AS DECIMAL(18,2))) AS DOUBLE) AS TotalSales
FROM (SELECT SalesAmount,
             CASE WHEN SalesAmount IS NULL THEN 'null' WHEN SalesAmount < 0 THEN 'negative'
                  WHEN SalesAmount >= 500 THEN '500+'
                  ELSE CAST(l AS VARCHAR) || '-' || CAST(l + 10 AS VARCHAR) END AS bucket,
             CASE WHEN SalesAmount IS NULL OR SalesAmount < 0 OR SalesAmount >= 500 THEN NULL ELSE l END AS lower
      FROM (SELECT SalesAmount,
                   CAST(FLOOR(TRY_CAST(SalesAmount AS DECIMAL(18,2)) / 10) * 10 AS INTEGER) AS l FROM silver) a) b
GROUP BY 1, 2
