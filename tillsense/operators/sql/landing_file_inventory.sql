SELECT path,
       TRY_CAST(NULLIF(regexp_extract(path, '(^|/)date=(\d{4}-\d{2}-\d{2})(/|$)', 2), '') AS DATE) AS folder_date,
       length, modification_time,
       regexp_extract(path, '[^/]*$') LIKE '%\_r1.csv' ESCAPE '\' AS is_copy
FROM landing_files
WHERE regexp_extract(path, '[^/]*$') LIKE '%.csv'
  AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
  AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')
