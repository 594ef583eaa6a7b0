SELECT Region, CAST(DATE_TRUNC('month', OrderTime) AS TIMESTAMP) AS Month,
       COUNT(DISTINCT StoreID) AS active_stores, COUNT(*) AS orders
FROM silver WHERE OrderTime IS NOT NULL AND StoreID IS NOT NULL GROUP BY 1, 2
