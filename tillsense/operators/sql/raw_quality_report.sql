SELECT * FROM (
  SELECT 'order_id_null' AS "check", COUNT(*) FILTER (WHERE OrderID IS NULL) AS failing_rows FROM order_feed
  UNION ALL SELECT 'order_id_repeated', COALESCE(SUM(n), 0) FROM
    (SELECT COUNT(*) AS n FROM order_feed WHERE OrderID IS NOT NULL GROUP BY OrderID HAVING COUNT(*) > 1) r
  UNION ALL SELECT 'order_time_null', COUNT(*) FILTER (WHERE OrderTime IS NULL) FROM order_feed
  UNION ALL SELECT 'order_time_unparsed', COUNT(*) FILTER (WHERE OrderTime IS NOT NULL AND NOT COALESCE(
      regexp_full_match(OrderTime, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?')
      AND TRY_CAST(OrderTime AS TIMESTAMP) IS NOT NULL, false)) FROM order_feed
  UNION ALL SELECT 'region_blank', COUNT(*) FILTER (WHERE Region IS NULL OR TRIM(Region, ' ') = '') FROM order_feed
  UNION ALL SELECT 'region_padded', COUNT(*) FILTER (WHERE starts_with(Region, ' ') OR suffix(Region, ' ')) FROM order_feed
  UNION ALL SELECT 'store_null', COUNT(*) FILTER (WHERE StoreID IS NULL) FROM order_feed
  UNION ALL SELECT 'amount_null', COUNT(*) FILTER (WHERE SalesAmount IS NULL) FROM order_feed
  UNION ALL SELECT 'amount_negative', COUNT(*) FILTER (WHERE SalesAmount < 0) FROM order_feed
  UNION ALL SELECT 'quantity_null', COUNT(*) FILTER (WHERE Quantity IS NULL) FROM order_feed
  UNION ALL SELECT 'quantity_not_positive', COUNT(*) FILTER (WHERE Quantity <= 0) FROM order_feed
  UNION ALL SELECT 'temperature_null', COUNT(*) FILTER (WHERE Temperature IS NULL) FROM order_feed
  UNION ALL SELECT 'temperature_nan', COUNT(*) FILTER (WHERE isnan(Temperature)) FROM order_feed
  UNION ALL SELECT 'temperature_implausible', COUNT(*) FILTER (WHERE NOT isnan(Temperature)
      AND (Temperature < -50 OR Temperature > 60)) FROM order_feed
  UNION ALL SELECT 'flag_null', COUNT(*) FILTER (WHERE AnomalyFlag IS NULL) FROM order_feed
  UNION ALL SELECT 'flag_type_mismatch', COUNT(*) FILTER (WHERE (AnomalyFlag = 1 AND AnomalyType IS NULL)
      OR (AnomalyFlag = 0 AND AnomalyType IS NOT NULL)) FROM order_feed
) q
