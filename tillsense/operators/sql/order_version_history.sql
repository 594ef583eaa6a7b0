-- A version begins with each file that changes any column of the order.
SELECT OrderID, OrderTime, Region, StoreID, SalesAmount, Quantity, Temperature,
       AnomalyFlag, AnomalyType, Channel, Notes, source_file, IsTempAnomaly,
       CAST(ROW_NUMBER() OVER v AS INTEGER) AS version, modification_time AS valid_from,
       LEAD(modification_time) OVER v AS valid_to, LEAD(place) OVER v IS NULL AS is_current
FROM (
  SELECT *, ROW_NUMBER() OVER w AS place,
         ROW_NUMBER() OVER w = 1
           OR OrderTime IS DISTINCT FROM LAG(OrderTime) OVER w
           OR Region IS DISTINCT FROM LAG(Region) OVER w
           OR StoreID IS DISTINCT FROM LAG(StoreID) OVER w
           OR SalesAmount IS DISTINCT FROM LAG(SalesAmount) OVER w
           OR Quantity IS DISTINCT FROM LAG(Quantity) OVER w
           OR Temperature IS DISTINCT FROM LAG(Temperature) OVER w
           OR AnomalyFlag IS DISTINCT FROM LAG(AnomalyFlag) OVER w
           OR AnomalyType IS DISTINCT FROM LAG(AnomalyType) OVER w
           OR Channel IS DISTINCT FROM LAG(Channel) OVER w
           OR Notes IS DISTINCT FROM LAG(Notes) OVER w
           OR IsTempAnomaly IS DISTINCT FROM LAG(IsTempAnomaly) OVER w AS changed
  FROM delivered
  WINDOW w AS (PARTITION BY OrderID ORDER BY modification_time NULLS FIRST, source_file)) d
WHERE changed
WINDOW v AS (PARTITION BY OrderID ORDER BY place)
