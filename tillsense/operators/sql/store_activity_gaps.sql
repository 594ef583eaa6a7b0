SELECT StoreID, MIN(Day) AS first_day, MAX(Day) AS last_day, CAST(COUNT(*) AS INTEGER) AS active_days,
       CAST(MAX(Day) - MIN(Day) + 1 - COUNT(*) AS INTEGER) AS missing_days,
       CAST(MAX(gap) AS INTEGER) AS longest_gap
FROM (SELECT StoreID, Day,
             COALESCE(Day - LAG(Day) OVER (PARTITION BY StoreID ORDER BY Day) - 1, 0) AS gap
      FROM trend) g
GROUP BY 1
