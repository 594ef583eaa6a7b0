SELECT COALESCE(l.path, r.source_file) AS path, l.path IS NOT NULL AS listed,
       COALESCE(r.n, 0) AS rows, l.length,
       CASE WHEN l.path IS NOT NULL AND COALESCE(r.n, 0) > 0 THEN 'ok'
            WHEN l.path IS NOT NULL THEN 'empty' ELSE 'unlisted' END AS status
FROM (SELECT path, length FROM landing_files
      WHERE regexp_extract(path, '[^/]*$') LIKE '%.csv'
        AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
        AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')) l
FULL OUTER JOIN (SELECT source_file, COUNT(*) AS n FROM order_feed GROUP BY 1) r ON l.path = r.source_file
