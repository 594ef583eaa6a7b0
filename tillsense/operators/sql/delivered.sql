-- One cleaned row per OrderID and file, with the time of the file.
SELECT OrderID, parsed AS OrderTime, UPPER(Region) AS Region, StoreID, SalesAmount, Quantity, Temperature, AnomalyFlag,
       COALESCE(AnomalyType, 'None') AS AnomalyType, Channel, Notes, source_file,
       CASE WHEN Temperature < 0 OR Temperature > 35 OR isnan(Temperature) THEN 1 ELSE 0 END AS IsTempAnomaly,
       modification_time
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY OrderID, source_file ORDER BY parsed NULLS LAST, Region NULLS LAST,
           StoreID NULLS LAST, SalesAmount NULLS LAST, Quantity NULLS LAST, Temperature NULLS LAST,
           AnomalyFlag NULLS LAST, AnomalyType NULLS LAST, Channel NULLS LAST, Notes NULLS LAST,
           OrderTime NULLS LAST) AS rn
  FROM (
    SELECT f.*, CAST(l.modification_time AS TIMESTAMP) AS modification_time,
           CASE WHEN regexp_full_match(f.OrderTime, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?')
                THEN TRY_CAST(f.OrderTime AS TIMESTAMP) END AS parsed
    FROM order_feed f LEFT JOIN landing_files l ON l.path = f.source_file
    WHERE f.OrderID IS NOT NULL) p) r
WHERE rn = 1
