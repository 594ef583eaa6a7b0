-- Each order with its store's latest usable room reading of the 24 hours up to it.
SELECT o.OrderID, o.StoreID, o.OrderTime, o.Temperature, o.IsTempAnomaly,
       CASE WHEN r.read_at >= o.OrderTime - INTERVAL 24 HOUR THEN r.reading_id END AS reading_id,
       CASE WHEN r.read_at >= o.OrderTime - INTERVAL 24 HOUR THEN r.read_at END AS read_at,
       CASE WHEN r.read_at >= o.OrderTime - INTERVAL 24 HOUR THEN r.room_temperature END AS room_temperature
FROM silver o ASOF LEFT JOIN (
  SELECT StoreID, CAST(read_at AS TIMESTAMP) AS read_at, MAX(reading_id) AS reading_id,
         ARG_MAX(Temperature, reading_id) AS room_temperature
  FROM sensor_log WHERE StoreID IS NOT NULL AND Temperature BETWEEN -50 AND 60 AND NOT isnan(Temperature)
  GROUP BY 1, 2) r
ON o.StoreID = r.StoreID AND o.OrderTime >= r.read_at
