-- One raw row per OrderID, survivor chosen as silver chooses it, columns unchanged.
SELECT OrderID, OrderTime, Region, StoreID, SalesAmount, Quantity, Temperature, AnomalyFlag,
       AnomalyType, Channel, Notes, source_file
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
