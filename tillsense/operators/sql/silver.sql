-- Silver: one row per OrderID (earliest parsed time, then the raw columns,
-- nulls last), with parsed time, upper-cased region, filled anomaly type and
-- the temperature flag.
SELECT OrderID, parsed AS OrderTime, UPPER(Region) AS Region, StoreID, SalesAmount, Quantity,
       Temperature, AnomalyFlag, COALESCE(AnomalyType, 'None') AS AnomalyType, Channel, Notes,
       source_file,
       CASE WHEN Temperature < 0 OR Temperature > 35 OR isnan(Temperature) THEN 1 ELSE 0 END AS IsTempAnomaly
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY OrderID ORDER BY parsed NULLS LAST, Region NULLS LAST,
           StoreID NULLS LAST, SalesAmount NULLS LAST, Quantity NULLS LAST, Temperature NULLS LAST,
           AnomalyFlag NULLS LAST, AnomalyType NULLS LAST, Channel NULLS LAST, Notes NULLS LAST,
           source_file NULLS LAST, OrderTime NULLS LAST) AS rn
  FROM (
    SELECT *, CASE WHEN regexp_full_match(OrderTime, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?')
                   THEN TRY_CAST(OrderTime AS TIMESTAMP) END AS parsed
    FROM order_feed) p
) r
WHERE rn = 1
