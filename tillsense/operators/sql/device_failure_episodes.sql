-- A store's device failures at most an hour apart form an episode; sales are
-- those of the 24 hours before its start and after its end.
SELECT e.StoreID, e.episode_start, e.episode_end, e.failures,
       CAST(COALESCE((SELECT SUM(TRY_CAST(s.SalesAmount AS DECIMAL(18,2))) FROM silver s WHERE s.StoreID = e.StoreID
         AND s.OrderTime >= e.episode_start - INTERVAL 24 HOUR AND s.OrderTime < e.episode_start), 0) AS DOUBLE) AS sales_before,
       CAST(COALESCE((SELECT SUM(TRY_CAST(s.SalesAmount AS DECIMAL(18,2))) FROM silver s WHERE s.StoreID = e.StoreID
         AND s.OrderTime > e.episode_end AND s.OrderTime <= e.episode_end + INTERVAL 24 HOUR), 0) AS DOUBLE) AS sales_after
FROM (
  SELECT StoreID, MIN(OrderTime) AS episode_start, MAX(OrderTime) AS episode_end, COUNT(*) AS failures
  FROM (
    SELECT StoreID, OrderTime, SUM(begins) OVER (PARTITION BY StoreID ORDER BY OrderTime) AS episode
    FROM (
      SELECT StoreID, OrderTime,
             CASE WHEN OrderTime - LAG(OrderTime) OVER (PARTITION BY StoreID ORDER BY OrderTime) <= INTERVAL 60 MINUTE
                  THEN 0 ELSE 1 END AS begins
      FROM silver
      WHERE AnomalyFlag = 1 AND AnomalyType = 'DeviceFailure' AND StoreID IS NOT NULL AND OrderTime IS NOT NULL) f) n
  GROUP BY StoreID, episode) e
