-- Per source: valid data segments older than the border still on disk, their bytes, the oldest
-- one and how far it trails the border.
WITH b AS (
  SELECT source, try_strptime(substr(max(file_name), 1, 12), '%Y%m%d%H%M') AS border_time
  FROM event_log
  WHERE regexp_matches(file_name, '^[0-9]{12}[^.]*[.]lg[px][^.]*$')
    AND try_strptime(substr(file_name, 1, 12), '%Y%m%d%H%M') IS NOT NULL
  GROUP BY source),
segs AS (
  SELECT source, length, try_strptime(substr(name, 1, 12), '%Y%m%d%H%M') AS t
  FROM log_files
  WHERE name LIKE '%lgp' AND regexp_matches(name, '^[0-9]{12}[^.]*[.]lg[px][^.]*$')
    AND try_strptime(substr(name, 1, 12), '%Y%m%d%H%M') IS NOT NULL)
SELECT s.source, count(*) AS segments, sum(s.length) AS bytes, min(s.t) AS oldest_time,
       min(b.border_time) AS border_time, date_diff('second', min(s.t), min(b.border_time)) AS backlog_s
FROM segs s JOIN b ON s.source = b.source
WHERE s.t < b.border_time
GROUP BY s.source
