-- Per source: the latest valid time among its data segments.
SELECT source, max(try_strptime(substr(name, 1, 12), '%Y%m%d%H%M')) AS newest_time
FROM log_files
WHERE name LIKE '%lgp'
  AND regexp_matches(name, '^[0-9]{12}[^.]*[.]lg[px][^.]*$')
  AND try_strptime(substr(name, 1, 12), '%Y%m%d%H%M') IS NOT NULL
GROUP BY source
