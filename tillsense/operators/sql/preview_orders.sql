SELECT * FROM silver ORDER BY OrderID NULLS LAST LIMIT 5
