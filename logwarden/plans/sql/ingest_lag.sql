-- Per source of the log or the listing: border time, newest time on disk and whether it lags.
WITH b AS (
  SELECT source, try_strptime(substr(max(file_name), 1, 12), '%Y%m%d%H%M') AS border_time
  FROM event_log
  WHERE regexp_matches(file_name, '^[0-9]{12}[^.]*[.]lg[px][^.]*$')
    AND try_strptime(substr(file_name, 1, 12), '%Y%m%d%H%M') IS NOT NULL
  GROUP BY source),
n AS (
  SELECT source, max(try_strptime(substr(name, 1, 12), '%Y%m%d%H%M')) AS newest_time
  FROM log_files
  WHERE name LIKE '%lgp' AND regexp_matches(name, '^[0-9]{12}[^.]*[.]lg[px][^.]*$')
    AND try_strptime(substr(name, 1, 12), '%Y%m%d%H%M') IS NOT NULL
  GROUP BY source),
s AS (SELECT source FROM event_log UNION SELECT source FROM log_files)
SELECT s.source, b.border_time, n.newest_time,
       coalesce(n.newest_time > b.border_time, false) AS lagging
FROM s LEFT JOIN b ON s.source = b.source LEFT JOIN n ON s.source = n.source
