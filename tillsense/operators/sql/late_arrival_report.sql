SELECT f.source_file,
       TRY_CAST(NULLIF(regexp_extract(f.source_file, '(^|/)date=(\d{4}-\d{2}-\d{2})(/|$)', 2), '') AS DATE) AS folder_date,
       l.modification_time, f.rows, f.unparsed_rows, f.max_lag_days, f.late_rows
FROM (SELECT source_file, COUNT(*) AS rows, COUNT(*) FILTER (WHERE d IS NULL) AS unparsed_rows,
             CAST(MAX(fd - d) AS INTEGER) AS max_lag_days, COUNT(*) FILTER (WHERE fd - d > 7) AS late_rows
      FROM (SELECT source_file,
                   CAST(CASE WHEN regexp_full_match(OrderTime, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?')
                             THEN TRY_CAST(OrderTime AS TIMESTAMP) END AS DATE) AS d,
                   TRY_CAST(NULLIF(regexp_extract(source_file, '(^|/)date=(\d{4}-\d{2}-\d{2})(/|$)', 2), '') AS DATE) AS fd
            FROM order_feed) x
      GROUP BY 1) f
LEFT JOIN landing_files l ON l.path = f.source_file
