SELECT StoreID, Month, refunds, CAST(refunded AS DOUBLE) AS refunded, CAST(gross AS DOUBLE) AS gross,
       CASE WHEN gross <> 0 THEN CAST(refunded AS DOUBLE) / CAST(gross AS DOUBLE) END AS refund_ratio
FROM (SELECT StoreID, CAST(DATE_TRUNC('month', OrderTime) AS TIMESTAMP) AS Month,
             COUNT(*) FILTER (WHERE SalesAmount < 0) AS refunds,
             COALESCE(SUM(-TRY_CAST(SalesAmount AS DECIMAL(18,2))) FILTER (WHERE SalesAmount < 0), 0) AS refunded,
             COALESCE(SUM(TRY_CAST(SalesAmount AS DECIMAL(18,2))) FILTER (WHERE SalesAmount > 0), 0) AS gross
      FROM silver WHERE StoreID IS NOT NULL AND OrderTime IS NOT NULL GROUP BY 1, 2) g
WHERE refunds > 0
