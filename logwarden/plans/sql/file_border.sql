-- Per source: the greatest valid loaded segment name and its time (NULLs without one).
WITH b AS (
  SELECT source, max(file_name) AS border_file FROM event_log
  WHERE regexp_matches(file_name, '^[0-9]{12}[^.]*[.]lg[px][^.]*$')
    AND try_strptime(substr(file_name, 1, 12), '%Y%m%d%H%M') IS NOT NULL
  GROUP BY source)
SELECT s.source, b.border_file,
       try_strptime(substr(b.border_file, 1, 12), '%Y%m%d%H%M') AS border_time
FROM (SELECT DISTINCT source FROM event_log) s LEFT JOIN b ON s.source = b.source
