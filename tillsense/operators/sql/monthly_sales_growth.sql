SELECT m.Region, m.Month, m.TotalSales, p.TotalSales AS prev_sales,
       CASE WHEN p.TotalSales <> 0 THEN (m.TotalSales - p.TotalSales) / p.TotalSales END AS growth
FROM monthly m
LEFT JOIN monthly p ON m.Region IS NOT DISTINCT FROM p.Region AND p.Month = m.Month - INTERVAL 1 MONTH
WHERE m.Month IS NOT NULL
