SELECT StoreID, TotalSales, share, CAST(rank AS INTEGER) AS rank,
       SUM(COALESCE(share, 0)) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM (SELECT StoreID, CAST(total AS DOUBLE) AS TotalSales,
             CASE WHEN grand <> 0 THEN CAST(total AS DOUBLE) / CAST(grand AS DOUBLE) END AS share,
             ROW_NUMBER() OVER (ORDER BY total DESC NULLS LAST, StoreID NULLS LAST) AS rank
      FROM (SELECT StoreID, SUM(TRY_CAST(SalesAmount AS DECIMAL(18,2))) AS total FROM silver GROUP BY 1) g,
           (SELECT SUM(TRY_CAST(SalesAmount AS DECIMAL(18,2))) AS grand FROM silver) t) r
