SELECT OrderID, COUNT(*) AS raw_rows, COUNT(DISTINCT source_file) AS files,
       COUNT(DISTINCT (OrderTime, Region, StoreID, SalesAmount, Quantity, Temperature, AnomalyFlag, AnomalyType)) AS versions,
       MIN(source_file) AS first_file, MAX(source_file) AS last_file
FROM order_feed WHERE OrderID IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
