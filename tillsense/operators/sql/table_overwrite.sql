SELECT * FROM silver WHERE IsTempAnomaly = 1
